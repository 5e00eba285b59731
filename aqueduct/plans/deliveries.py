"""Jobs that start from the files as the utility delivers them: survey, link sheets and wide billing sheets.

Each job reads a folder of mixed CSV, XLSX and Parquet files (see ``aqueduct.sources.deliveries``),
checks its headers before anything is written, reports bad cells with file and row, writes the
clean table and returns it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.functions import periods
from aqueduct.functions.text import is_non_numeric, parse_amount, parse_key
from aqueduct.operators import ledger, links
from aqueduct.params import DEFAULTS, Assumptions
from aqueduct.plans import ingest
from aqueduct.plans.model import WaterModel
from aqueduct.plans.storage import write_table
from aqueduct.sources.deliveries import NAMED, Delivery, read_delivery
from aqueduct.sources.sheets import CSV_NULL_TOKENS, SURVEY_HEADERS, SURVEY_TYPES

SUBSCRIPTION, BLOCK = "Subscription Number", "Block Number"


def ingest_survey_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the valid buildings from survey files; ``row_id`` counts all rows of all files.

    A column that a file lacks is null.  A status that is empty, ``N/A``, ``NA`` or ``null`` is null.
    """
    sheet = read_delivery(spark, folder, out).table(tuple(SURVEY_HEADERS))

    def typed(header: str, name: str) -> F.Column:
        text = F.col(f"`{header}`")
        if SURVEY_TYPES[name] == "string":
            return F.when(~text.isin("", *CSV_NULL_TOKENS), text)
        if SURVEY_TYPES[name] == "double":
            return text.try_cast("double")
        number = text.try_cast("double")  # a column of whole numbers with gaps often arrives as 12.0
        return F.coalesce(text.try_cast("long"), F.when(number == F.floor(number), number.try_cast("long")))

    return ingest.ingest_survey(spark, sheet.select("row_id", *[typed(h, c).alias(c) for h, c in SURVEY_HEADERS.items()]), out)


def ingest_link_sheets(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Build the links table from sheets that name subscriptions and blocks, in either order of columns."""
    delivery = read_delivery(spark, folder, out)
    delivery.require((SUBSCRIPTION, BLOCK))
    # Kept first, as the key parser refers to a cell's text many times.
    rows = spark.read.parquet(write_table(delivery.table((SUBSCRIPTION, BLOCK)), f"{out}/link_rows"))
    keys = F.array(*[F.struct(F.lit(h).alias("header"), F.col(f"`{h}`").alias("text")) for h in (SUBSCRIPTION, BLOCK)])
    bad = rows.select("file", "row", F.inline(F.filter(keys, lambda c: is_non_numeric(c["text"]))))
    write_table(bad, f"{out}/non_numeric_keys")
    raw = rows.select("row_id", F.col(f"`{SUBSCRIPTION}`").alias("subscription_number"), F.col(f"`{BLOCK}`").alias("block_number"))
    write_table(links.clean_links(raw), f"{out}/links")
    return spark.read.parquet(f"{out}/links").select("subscription_id", "block_id", "row_id")


def sheet_headers(delivery: Delivery) -> DataFrame:
    """Each header but the subscription's: file, sheet, position, period_label, and the period it names, if any."""
    found = (delivery.files.select("file", "sheet", F.posexplode("headers").alias("position", "period_label"))
             .where(F.col("period_label").isNotNull() & ~F.col("period_label").isin("", SUBSCRIPTION)))
    return found.join(periods.label_periods(found.select("period_label").distinct()), "period_label", "left")


def check_headers(headers: DataFrame) -> None:
    """Raise :class:`~aqueduct.operators.ledger.PeriodLabelConflict` if two headers of a sheet name one month.

    The parts of a sheet repeat its headers, which is no conflict.
    """
    per_file = (headers.where(F.col("period").isNotNull()).groupBy("sheet", "file", "period")
                .agg(F.array_sort(F.collect_list("period_label")).alias("labels")))
    clashes = (per_file.groupBy("sheet", "period").agg(F.collect_set("labels").alias("labels"))
               .where((F.size("labels") > 1) | (F.size(F.get("labels", F.lit(0))) > 1)).orderBy("sheet", "period").take(NAMED))
    if clashes:
        raise ledger.PeriodLabelConflict("; ".join(
            f"{c.sheet}: {' and '.join(map(repr, sorted(label for part in c.labels for label in part)))} all name {c.period}" for c in clashes))


def ingest_bill_sheets(spark: SparkSession, folder: str, measure: str, out: str) -> DataFrame:
    """Build one measure's ledger from wide sheets with a column per month.

    Every row has a cell under each date header of its own file, blank ones counting 0.  Of
    several rows for a subscription and month, the first by sheet name and row wins.  Headers
    that name no month, and cells that are no numbers, are reported.
    """
    delivery = read_delivery(spark, folder, out)
    delivery.require((SUBSCRIPTION,))
    headers = spark.read.parquet(write_table(sheet_headers(delivery), f"{out}/sheet_headers"))
    check_headers(headers)
    write_table(headers.where("period IS NULL").select("file", "position", F.col("period_label").alias("header")), f"{out}/non_date_headers")

    months = (headers.where("period IS NOT NULL").groupBy("file")
              .agg(F.collect_list(F.struct("position", "period_label", "period")).alias("months")))
    rows = (delivery.rows.join(delivery.files, "file").join(months, "file")
            .select("file", "row", "row_id", "sheet", "months", "cells", delivery.column(SUBSCRIPTION).alias("subscription_number")))
    texts = F.concat(F.array(F.struct(F.lit(SUBSCRIPTION).alias("header"), F.col("subscription_number").alias("text"))),
                     F.transform("months", lambda m: F.struct(m["period_label"].alias("header"), F.get("cells", m["position"]).alias("text"))))
    bad = rows.select("file", "row", F.inline(F.filter(texts, lambda c: is_non_numeric(c["text"]))))
    write_table(bad, f"{out}/non_numeric_cells")

    # The key is parsed once per sheet row, before the row is spread over its months.
    keyed = rows.select(parse_key(F.col("subscription_number")).alias("subscription_id"), "row_id", F.col("sheet").alias("source_file"), "cells", "months")
    cells = (keyed.where(F.col("subscription_id").isNotNull()).select("*", F.explode("months").alias("month"))
             .select("subscription_id", F.col("month.period").alias("period"), parse_amount(F.get("cells", F.col("month.position"))).alias("amount"),
                     "row_id", "source_file"))
    winners = ledger.pick_numbered_winners(cells, delivery.files.select(F.col("sheet").alias("source_file")))
    path = ingest.write_ledger(ledger.as_measure(winners, measure), f"{out}/ledger", measure)
    return ingest.read_ledger(spark, path, measure)


def bill_ledgers(spark: SparkSession, volume_folder: str, value_folder: str, out: str) -> DataFrame:
    """Both ledgers from their folders of wide sheets, in one table of measure, subscription_id, period, amount, source_file."""
    parts = [ingest_bill_sheets(spark, folder, measure, f"{out}/{measure}").select(
                 F.lit(measure).alias("measure"), "subscription_id", "period", F.col(measure).alias("amount"), "source_file")
             for measure, folder in (("volume", volume_folder), ("value", value_folder))]
    return parts[0].unionByName(parts[1])


def zone_losses_from_files(spark: SparkSession, survey_folder: str, link_folder: str, value_folder: str, out: str,
                           a: Assumptions = DEFAULTS) -> DataFrame:
    """The whole job from delivered files to each zone's monthly commercial losses, written under ``out``."""
    value = ingest_bill_sheets(spark, value_folder, "value", f"{out}/value")
    m = WaterModel.from_clean(spark, ingest_survey_files(spark, survey_folder, f"{out}/survey"),
                              ingest_link_sheets(spark, link_folder, f"{out}/links"), None, value, a)
    losses = m.losses("zone")
    return spark.read.parquet(write_table(losses, f"{out}/zone_commercial_losses")).select(*losses.columns)
