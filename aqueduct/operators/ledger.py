"""Billing sheets: from raw cells to a ledger of one amount per subscription and month.

Bills arrive one row per sheet cell: the sheet row's subscription number,
the raw column header and the raw cell text.  A cell belongs to a period
when its header names a month; its subscription must be numeric text; a
blank or non-numeric amount counts as 0 (and is reported).  When several
cells give the same subscription and month, the one from the earliest sheet
row (smallest ``row_id``) wins and the rest are discarded, not summed.

The winner is picked with ``min_by(column, row_id)``: an associative
aggregate that Spark combines on each partition before the shuffle, so the
bulk account that fills a tenth of every sheet reduces to one row per month
before any data moves.  Each column is its own aggregate, so a job that never
reads ``source_file`` does not carry it: the optimizer drops the unused
aggregate and the rest runs as a hash aggregate.  Exact repeated deliveries of a cell are copies and
change no winner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.functions import periods
from aqueduct.functions.text import is_missing, is_non_numeric, parse_amount, parse_key

LEDGER_COLUMNS = ("subscription_id", "period", "amount", "row_id", "source_file")

#: Up to so many distinct month headers are sent to every task; more are joined like any other table.
BROADCAST_HEADERS = 10_000


class PeriodLabelConflict(ValueError):
    """Two headers of one sheet name the same month, so its cells cannot be told apart."""


def label_periods(raw: DataFrame) -> DataFrame:
    """Each distinct header text that names a period, with that period.

    Headers repeat on every cell of their column, so a first job reads that
    column alone and parses each distinct text once.  The few dozen found are
    broadcast: the cells, a few values of which fill the whole table, are
    never shuffled by header.
    """
    named = periods.label_periods(raw.select("period_label").distinct()).where(F.col("period").isNotNull())
    found = named.limit(BROADCAST_HEADERS + 1).collect()
    if len(found) > BROADCAST_HEADERS:
        return named
    return F.broadcast(raw.sparkSession.createDataFrame(found, "period_label string, period date"))


def parsed_cells(raw: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Raw cells with ``period``, ``subscription_id`` and parsed ``amount`` alongside the raw text.

    ``headers`` may give the sheets' distinct headers, if the caller has them; the cells are then not read for them.
    """
    cells = raw.select(
        "row_id", "source_file", "subscription_number", "period_label", F.col("amount").alias("raw_amount"),
        "loaded_at",
        parse_key(F.col("subscription_number")).alias("subscription_id"),
        parse_amount(F.col("amount")).alias("amount"),
    )
    return cells.join(label_periods(raw if headers is None else headers), "period_label", "left")


def period_cells(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Cells whose header names a period (from ``parsed`` when the caller already parsed ``raw``)."""
    cells = parsed if parsed is not None else parsed_cells(raw)
    return cells.where(F.col("period").isNotNull())


def ledger_candidates(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Period cells with a usable subscription number: the rows that compete for the ledger."""
    return period_cells(raw, parsed).where(F.col("subscription_id").isNotNull())


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One row per (subscription_id, period): the candidate with the smallest ``row_id``.

    Works on any frame with the ledger columns, so merges, backfills and
    streams reuse it to combine an old ledger with new cells.
    """
    return (candidates
            .groupBy("subscription_id", "period")
            .agg(F.min_by("amount", "row_id").alias("amount"),
                 F.min("row_id").alias("row_id"),
                 F.min_by("source_file", "row_id").alias("source_file")))


def pick_numbered_winners(candidates: DataFrame, names: DataFrame) -> DataFrame:
    """:func:`pick_winners` for cells whose ``source_file`` is one of ``names``, a table with a row per sheet or more.

    Each file's name is carried as a number.  Spark then aggregates by hashing; to carry a
    text along, it would sort all cells, before and after the shuffle.
    """
    numbers = F.broadcast(names.where(F.col("source_file").isNotNull()).select("source_file").distinct()
                          .select("source_file", F.row_number().over(Window.orderBy("source_file")).alias("file_number")))
    winners = (candidates.join(numbers, "source_file", "left")
               .groupBy("subscription_id", "period")
               .agg(F.min_by("amount", "row_id").alias("amount"),
                    F.min("row_id").alias("row_id"),
                    F.min_by("file_number", "row_id").alias("file_number")))
    return winners.join(numbers, "file_number", "left").select(*LEDGER_COLUMNS)


def build_ledger(raw: DataFrame, parsed: DataFrame | None = None, headers: DataFrame | None = None) -> DataFrame:
    """The ledger: ``subscription_id, period, amount, row_id, source_file``.

    It is built faster with ``headers``, the distinct ``source_file, period_label`` of ``raw``.
    """
    candidates = ledger_candidates(raw, parsed).select(*LEDGER_COLUMNS)
    return pick_winners(candidates) if headers is None else pick_numbered_winners(candidates, headers)


def as_measure(ledger: DataFrame, measure: str) -> DataFrame:
    """Rename the generic ``amount`` to the measure's name (``volume`` or ``value``)."""
    return ledger.select("subscription_id", "period", F.col("amount").alias(measure), "row_id", "source_file")


def label_conflicts(raw: DataFrame) -> DataFrame:
    """Sheets where two distinct headers name the same period, with the clashing labels."""
    labels = raw.select("source_file", "period_label").distinct()
    named = labels.join(label_periods(raw), "period_label")
    return (named.where(F.col("period").isNotNull())
            .groupBy("source_file", "period")
            .agg(F.count(F.lit(1)).alias("labels"), F.sort_array(F.collect_set("period_label")).alias("period_labels"))
            .where(F.col("labels") > 1))


def check_period_labels(raw: DataFrame, max_named: int = 20) -> None:
    """Raise :class:`PeriodLabelConflict` naming the sheet and labels when a month is headed twice.

    Only the distinct (sheet, header) pairs are aggregated.  The error counts all
    conflicts and names the first ``max_named``; :func:`label_conflicts` lists them all.
    """
    conflicts = label_conflicts(raw)
    first = conflicts.orderBy("source_file", "period").take(max_named)
    if first:
        detail = "; ".join(
            f"{r['source_file']}: {' and '.join(repr(x) for x in r['period_labels'])} both name {r['period']}"
            for r in first
        )
        total = len(first) if len(first) < max_named else conflicts.count()
        raise PeriodLabelConflict(f"period headers collide in {total} sheet months, such as {detail}")


def non_numeric_amounts(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Period cells whose amount is present but not a number (they count as 0), repeated deliveries once."""
    return (period_cells(raw, parsed).where(is_non_numeric(F.col("raw_amount")))
            .select("row_id", "source_file", "period_label", F.col("raw_amount").alias("raw_value"))
            .dropDuplicates(["row_id", "period_label"]))


def dropped_subscription_cells(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Period cells dropped because their subscription number is missing or not numeric, repeated deliveries once."""
    return (period_cells(raw, parsed).where(F.col("subscription_id").isNull())
            .select("row_id", "source_file", "period_label", "subscription_number")
            .dropDuplicates(["row_id", "period_label"]))


def discarded_cells(raw: DataFrame) -> DataFrame:
    """Candidate cells that lost to an earlier sheet row for the same subscription and month.

    Exact repeated deliveries are removed first so that a copy of the winner
    is not counted as discarded.
    """
    cells = ledger_candidates(raw.dropDuplicates(["row_id", "period_label"]))
    winners = pick_winners(cells.select(*LEDGER_COLUMNS)).select(
        "subscription_id", "period", F.col("row_id").alias("winner_row_id"))
    return (cells.join(winners, ["subscription_id", "period"])
            .where(F.col("row_id") > F.col("winner_row_id"))
            .drop("winner_row_id"))


def discarded_duplicate_bills(raw: DataFrame, measure: str) -> DataFrame:
    """Per subscription: discarded cells, the sheet rows they came from, and the amount ignored."""
    return (discarded_cells(raw)
            .groupBy("subscription_id")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_distinct("row_id").alias("rows"),
                 F.sum("amount").alias("amount"))
            .select(F.lit(measure).alias("measure"), "subscription_id", "cells", "rows", "amount"))


def period_labels(raws: list[DataFrame]) -> DataFrame:
    """Each distinct header text with the period it names and how many sheets use it."""
    labels = None
    for raw in raws:
        part = raw.select("period_label", "source_file")
        labels = part if labels is None else labels.unionByName(part)
    counts = labels.groupBy("period_label").agg(F.count_distinct("source_file").alias("sheets"))
    return (counts.join(periods.label_periods(counts), "period_label", "left")
            .select("period_label", "period", "sheets"))


def billing_quality_by_file(raw: DataFrame, measure: str) -> DataFrame:
    """Per delivered sheet: size, header, blank, bad-cell, repeat and re-delivery counts.

    Distinct cells are folded first into one row per sheet row and one row per
    (sheet, header), then summed per sheet; no aggregate needs a distinct count
    over cells, so nothing is expanded or shuffled more than once per level.
    """
    total = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("table_rows"))
    cells = parsed_cells(raw.dropDuplicates(["row_id", "period_label"]))
    named = F.col("period").isNotNull()
    per_row = cells.groupBy("source_file", "row_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(named).alias("period_cells"),
        F.count_if(named & is_missing(F.col("raw_amount"))).alias("blank_cells"),
        F.count_if(named & is_non_numeric(F.col("raw_amount"))).alias("non_numeric_cells"),
        F.max(F.col("subscription_id").isNull()).alias("bad_subscription"),
        F.max("subscription_id").alias("subscription_id"),
    )
    per_sheet = per_row.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.sum("period_cells").alias("period_cells"),
        F.sum("blank_cells").alias("blank_cells"),
        F.sum("non_numeric_cells").alias("non_numeric_cells"),
        F.count_if("bad_subscription").alias("bad_subscription_rows"),
        F.sum("cells").alias("distinct_cells"),
    )
    headers = (cells.where(~named).select("source_file", "period_label").distinct()
               .groupBy("source_file").agg(F.count(F.lit(1)).alias("non_date_headers")))
    repeated = (per_row.where(F.col("subscription_id").isNotNull())
                .groupBy("source_file", "subscription_id").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("source_file").agg(F.sum(F.col("n") - 1).alias("repeated_rows")))
    zero = F.lit(0).cast("long")
    return (per_sheet.join(total, "source_file").join(headers, "source_file", "left")
            .join(repeated, "source_file", "left")
            .select(F.lit(measure).alias("measure"), "source_file", "sheet_rows",
                    F.col("period_cells").cast("long").alias("period_cells"),
                    F.coalesce("non_date_headers", zero).alias("non_date_headers"),
                    F.col("blank_cells").cast("long").alias("blank_cells"),
                    F.col("non_numeric_cells").cast("long").alias("non_numeric_cells"),
                    "bad_subscription_rows",
                    F.coalesce(F.col("repeated_rows").cast("long"), zero).alias("repeated_rows"),
                    (F.col("table_rows") - F.col("distinct_cells")).cast("long").alias("repeated_deliveries")))


def late_bill_arrivals(raw: DataFrame, measure: str, late_days: int = 60) -> DataFrame:
    """Per month billed: cells, cells that arrived more than ``late_days`` after month end, worst delay.

    Repeated deliveries are dropped on the three columns the report needs, so
    the shuffle carries no amounts or subscription text.
    """
    cells = raw.select("row_id", "period_label", "loaded_at").dropDuplicates(["row_id", "period_label"])
    cells = cells.join(label_periods(raw), "period_label").where(F.col("period").isNotNull())
    # Wall-clock arithmetic on zone-less timestamps, so daylight saving never shifts a delay.
    month_end = F.add_months(F.col("period"), 1).cast("timestamp_ntz")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    delay_days = F.timestamp_diff("MICROSECOND", month_end, loaded) / F.lit(86_400_000_000.0)
    return (cells.select("period", delay_days.alias("delay"))
            .groupBy("period")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_if(F.col("delay") > late_days).alias("late_cells"),
                 F.max("delay").alias("max_delay_days"))
            .select(F.lit(measure).alias("measure"), "period", "cells", "late_cells", "max_delay_days"))


def list_periods(ledger: DataFrame, measure: str) -> DataFrame:
    """The ledger's months in date order, flagging the first and last (the default range).

    The rank runs over the distinct months only (a few dozen rows), never over cells.
    """
    from pyspark.sql import Window

    periods = ledger.select("period").distinct().withColumn("measure", F.lit(measure))
    w = Window.partitionBy("measure")
    return periods.select(
        "measure", "period",
        F.row_number().over(w.orderBy("period")).alias("position"),
        (F.col("period") == F.min("period").over(w)).alias("is_first"),
        (F.col("period") == F.max("period").over(w)).alias("is_last"),
    )
