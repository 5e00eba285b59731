"""Ingest jobs: clean each raw input, write the clean table and its problem reports, return the table.

Each job writes under a folder it is given (by default a fresh run folder
under the cluster's shared checkpoint folder) and returns the clean table
read back from storage, so callers build on the written data rather than
on the lineage that produced it.  Ledgers are partitioned by period, so a
month can be re-ingested or read on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqueduct.operators import calibration, demand, ledger, links, population, survey
from aqueduct.params import DEFAULTS, Assumptions
from aqueduct.plans.model import WaterModel
from aqueduct.plans.storage import run_folder, write_table
from aqueduct.sources import tables

LEDGER_OUTPUT = ("subscription_id", "period", "{measure}", "row_id", "source_file")


def ledger_columns(measure: str) -> list[str]:
    return [c.format(measure=measure) for c in LEDGER_OUTPUT]


def read_ledger(spark: SparkSession, path: str, measure: str) -> DataFrame:
    """A ledger written by :func:`write_ledger`, with its columns in ledger order; it may hold no rows yet."""
    schema = f"subscription_id long, {measure} double, row_id long, source_file string, period date"
    return spark.read.schema(schema).parquet(path).select(*ledger_columns(measure))


def write_ledger(ledger_df: DataFrame, path: str, measure: str) -> str:
    """Write a ledger partitioned by period, replacing whatever was at ``path``."""
    return write_table(ledger_df.select(*ledger_columns(measure)), path, partition_by=["period"])


def ingest_survey(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write valid buildings, the quarantined rows and the unexpected-status report under ``out``."""
    write_table(survey.valid_buildings(raw), f"{out}/valid_buildings")
    write_table(survey.quarantined_buildings(raw), f"{out}/quarantined_buildings")
    write_table(survey.unexpected_statuses(raw), f"{out}/unexpected_statuses")
    return spark.read.parquet(f"{out}/valid_buildings").select(*survey.VALID_COLUMNS)


def ingest_links(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the bad key cells report and the links table (first row per subscription)."""
    write_table(links.bad_link_cells(raw), f"{out}/bad_link_cells")
    write_table(links.clean_links(raw), f"{out}/links")
    return spark.read.parquet(f"{out}/links").select("subscription_id", "block_id", "row_id")


def ingest_bills(spark: SparkSession, raw: DataFrame, measure: str, out: str) -> DataFrame:
    """Validate headers, write bad-cell reports and the period-partitioned ledger of one measure.

    Raises :class:`~aqueduct.operators.ledger.PeriodLabelConflict` before writing
    anything when one sheet heads two columns with the same month.
    """
    ledger.check_period_labels(raw)
    # Nothing is cached: each output scans only the columns that it needs.
    parsed = ledger.parsed_cells(raw)
    write_table(ledger.non_numeric_amounts(raw, parsed), f"{out}/{measure}_non_numeric_amounts")
    write_table(ledger.dropped_subscription_cells(raw, parsed), f"{out}/{measure}_dropped_subscription_cells")
    path = f"{out}/{measure}_ledger"
    write_ledger(ledger.as_measure(ledger.build_ledger(raw, parsed), measure), path, measure)
    return read_ledger(spark, path, measure)


def survey_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Classify the survey, quarantine unrecognised statuses and write the valid buildings."""
    return ingest_survey(spark, tables.read_survey(spark, folder), out or run_folder(spark, "survey_ingest"))


def links_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean the link sheet, report bad keys and write the links table."""
    return ingest_links(spark, tables.read_links(spark, folder), out or run_folder(spark, "links_ingest"))


def billed_volume_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn raw billed-volume cells into the volume ledger, written by period."""
    raw = tables.read_bills(spark, folder, "volume")
    return ingest_bills(spark, raw, "volume", out or run_folder(spark, "billed_volume_ingest"))


def billed_value_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Turn raw billed-value cells into the value ledger, written by period."""
    raw = tables.read_bills(spark, folder, "value")
    return ingest_bills(spark, raw, "value", out or run_folder(spark, "billed_value_ingest"))


def full_loss_analysis(spark: SparkSession, folder: str, out: str | None = None,
                       a: Assumptions = DEFAULTS) -> DataFrame:
    """The whole zone analysis: ingest all inputs, then summary, demand, billing and losses.

    Every intermediate is written as a table under ``out`` and the next step
    reads it back, so each stage's lineage is cut at durable storage and a
    lost executor only repeats the stage it was in.  Returns zone commercial
    losses.
    """
    out = out or run_folder(spark, "full_loss_analysis")
    valid = ingest_survey(spark, tables.read_survey(spark, folder), f"{out}/survey")
    link_rows = ingest_links(spark, tables.read_links(spark, folder), f"{out}/links")
    volume = ingest_bills(spark, tables.read_bills(spark, folder, "volume"), "volume", f"{out}/volume")
    value = ingest_bills(spark, tables.read_bills(spark, folder, "value"), "value", f"{out}/value")
    m = WaterModel.from_clean(spark, valid, link_rows, volume, value, a)

    summary_path = write_table(population.user_summary(valid, "zone", a), f"{out}/zone_user_summary")
    summary = spark.read.parquet(summary_path)
    write_table(demand.area_demand(summary, "zone", a), f"{out}/zone_monthly_demand")
    m.use_summary("zone", summary)
    write_table(m.volume_billing("zone"), f"{out}/zone_volume_billing")
    losses_path = write_table(m.losses("zone"), f"{out}/zone_commercial_losses")
    return spark.read.parquet(losses_path).select(
        "zone", "period", "billed_value", "demand_m3", "expected_value", "pct_billed_value", "loss")


def calibrated_zone_losses(spark: SparkSession, folder: str, out: str | None = None, a: Assumptions = DEFAULTS) -> DataFrame:
    """Zone losses with the price and seasonal factors that the bills show, beside the losses under ``a``.

    The measured values, thirteen numbers, are written as tables under ``out``.
    """
    out = out or run_folder(spark, "calibrated_zone_losses")
    m = WaterModel.from_folder(spark, folder, a)
    volume, value = (ingest_bills(spark, m.raw_bills(measure), measure, f"{out}/{measure}") for measure in ("volume", "value"))
    m = WaterModel.from_clean(spark, m.valid, m.links, volume, value, a)
    write_table(calibration.measured_price(volume, value), f"{out}/measured_price")
    write_table(calibration.measured_factors(volume, a), f"{out}/measured_factors")
    price = spark.read.parquet(f"{out}/measured_price").first()["price"]
    factors = spark.read.parquet(f"{out}/measured_factors").orderBy("month").collect()
    measured = a.replace(price=price, factors=tuple(r["factor"] for r in factors), variation=1.0)
    return calibration.recalculated_losses(m.losses("zone"), m.summary("zone"), "zone", measured)
