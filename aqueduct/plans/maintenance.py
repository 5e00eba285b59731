"""Ledger maintenance jobs: merging a new delivery, and re-ingesting chosen months.

Both work on a ledger that is kept by appending and finish by reading it back, so the
returned rows are what later jobs will see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.plans.ledger_store import LedgerStore, backfill_months, merge_delivery
from aqueduct.plans.storage import run_folder, write_table
from aqueduct.sources import tables


def loaded_before(raw: DataFrame, instant: str) -> DataFrame:
    """Cells that reached the warehouse before ``instant`` (a wall-clock timestamp)."""
    return raw.where(F.col("loaded_at") < F.lit(instant).cast("timestamp_ntz"))


def loaded_since(raw: DataFrame, instant: str) -> DataFrame:
    """Cells that reached the warehouse at or after ``instant``."""
    return raw.where(F.col("loaded_at") >= F.lit(instant).cast("timestamp_ntz"))


def billing_ledger_merge(spark: SparkSession, folder: str, cutoff: str = "2024-07-01 00:00:00",
                         out: str | None = None, measure: str = "volume") -> DataFrame:
    """Build the ledger as it stood at ``cutoff``, then merge every cell delivered since.

    The ledger's folder then reads as the merged ledger; the delivery's non-numeric cells are
    written as a report.  The result equals ingesting all cells at once, whichever order they
    arrived in.
    """
    out = out or run_folder(spark, "billing_ledger_merge")
    raw = tables.read_bills(spark, folder, measure)
    store = LedgerStore(spark, f"{out}/{measure}_ledger", measure)
    merge_delivery(store, loaded_before(raw, cutoff))
    write_table(merge_delivery(store, loaded_since(raw, cutoff)), f"{out}/{measure}_delivery_non_numeric_amounts")
    return store.read()


def billing_period_backfill(spark: SparkSession, folder: str, start: str = "2023-01-01", end: str = "2023-06-01",
                            out: str | None = None, measure: str = "volume", runs: int = 2) -> DataFrame:
    """Ingest the ledger, then re-ingest the months from ``start`` to ``end`` ``runs`` times.

    Other months keep their files; repeating the backfill changes nothing.
    """
    out = out or run_folder(spark, "billing_period_backfill")
    raw = tables.read_bills(spark, folder, measure)
    store = LedgerStore(spark, f"{out}/{measure}_ledger", measure)
    merge_delivery(store, raw)
    for _ in range(runs):
        backfill_months(store, raw, start, end)
    return store.read()
