"""Structured Streaming ingest of billing cells into ledgers and zone reports.

Cells land as Parquet files in a landing folder as they are delivered (late
months and repeated deliveries included).  A file-source stream picks them
up and each micro-batch, in ``foreachBatch``:

1. parses the batch's cells and writes its non-numeric amounts as a report
   (one folder per batch id, overwritten if the batch is replayed);
2. appends the batch's winners to the ledger, where the cell with the smaller
   ``row_id`` wins whatever the arrival order;
3. optionally adds what the batch changed to the zone totals.

The stream's checkpoint records which files were consumed, so a restarted
query resumes where it stopped.  A batch replayed after a failure is
harmless: its write to the ledger has a name and counts once, and what it
changed is worked out against the ledger before that write.  No cell is ever dropped for arriving late, because the
ledger is merged rather than windowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aqueduct.functions.numeric import rnd
from aqueduct.operators import billing, ledger as cells
from aqueduct.params import DEFAULTS, Assumptions
from aqueduct.plans.ingest import read_ledger
from aqueduct.plans.ledger_store import LedgerStore, Write
from aqueduct.plans.storage import write_table

# Schema of a raw billing cell as delivered to the landing folder.
CELL_SCHEMA = ("row_id long, source_file string, subscription_number string, period_label string, "
               "amount string, loaded_at timestamp_ntz")

#: Called after each batch with the ledger, the batch's write to it and the batch id.
BatchHook = Callable[[LedgerStore, Write, int], None]


def read_cell_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw billing cells from Parquet files dropped into ``landing``, oldest files first."""
    reader = spark.readStream.schema(CELL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


class LedgerSink:
    """``foreachBatch`` handler that keeps one measure's ledger (and optional totals) current."""

    def __init__(self, store: LedgerStore, reports_path: str, after_append: BatchHook | None = None):
        self.store = store
        self.reports_path = reports_path
        self.after_append = after_append

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        headers = self.store.check_headers(batch)
        parsed = cells.parsed_cells(batch, headers)
        write_table(cells.non_numeric_amounts(batch, parsed), f"{self.reports_path}/batch_id={batch_id}")
        write = self.store.append(cells.as_measure(cells.build_ledger(batch, parsed, headers), self.store.measure), f"batch-{batch_id}")
        if self.after_append is not None:
            self.after_append(self.store, write, batch_id)
        self.store.compact()


def start_ledger_stream(spark: SparkSession, landing: str, measure: str, ledger_path: str, reports_path: str,
                        checkpoint: str, available_now: bool = True, files_per_batch: int | None = None,
                        after_append: BatchHook | None = None) -> StreamingQuery:
    """Start the ingest stream of one measure.

    ``available_now`` processes everything that has landed and then stops (for
    scheduled runs); otherwise the query keeps running and polls for new files.
    """
    sink = LedgerSink(LedgerStore(spark, ledger_path, measure), reports_path, after_append)
    writer = (read_cell_stream(spark, landing, files_per_batch).writeStream
              .queryName(f"{measure}_ledger_ingest")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query started with ``available_now`` has consumed what had landed, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class ZoneTotals:
    """Billed totals per zone and month, kept as the sum of what each batch changed.

    A cell that wins its subscription's month adds its amount and takes away that of the cell it
    replaces.  So a late cell costs one key, and no month is summed again; of the ledger, only the
    months that the batch has cells for are read.  Old and new rows are dealt out by subscription
    once, which serves to compare them and to find their zones.  ``owners`` names each linked
    subscription's zone; pass a written table, as every batch reads it.
    """

    def __init__(self, spark: SparkSession, path: str, owners: DataFrame):
        self.spark, self.path, self.owners = spark, path, owners

    def __call__(self, store: LedgerStore, write: Write, batch_id: int) -> None:
        keys, amount = ["subscription_id", "period"], store.measure
        new = read_ledger(self.spark, write.path, amount).select(*keys, F.col(amount).alias("amount"), "row_id", F.lit(True).alias("is_new"))
        months = [r.period for r in new.select("period").distinct().collect()]
        old = (store.rows(before=write.number).where(F.col("period").isin(months))
               .select(*keys, "amount", "row_id", F.lit(False).alias("is_new")))
        new_row, old_row = F.when(F.col("is_new"), F.col("row_id")), F.when(~F.col("is_new"), F.col("row_id"))
        won = (new.unionByName(old).repartition("subscription_id").groupBy(*keys)
               .agg(F.max("is_new").alias("is_new"), F.min(new_row).alias("row_id"), F.min(old_row).alias("old_row_id"),
                    F.min_by("amount", new_row).alias("new"), F.min_by("amount", old_row).alias("old"))
               .where("is_new AND (old_row_id IS NULL OR row_id < old_row_id)"))
        signed = won.select(*keys, F.explode(F.array(F.col("new"), -F.col("old"))).alias("amount"))
        ordinary = F.abs("amount") < billing.WHOLE_DOUBLES
        changes = (signed.join(self.owners.select("subscription_id", "zone"), "subscription_id", "left").groupBy("zone", "period")
                   .agg(F.sum(F.when(ordinary, F.col("amount")).cast(billing.EXACT)).alias("exact"), F.sum(F.when(~ordinary, F.col("amount"))).alias("extreme")))
        write_table(changes, f"{self.path}/batch_id={batch_id}")

    def read(self, summary: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
        """Every zone of ``summary`` against every month of the ledger: zone, period, demand_m3 and the total billed."""
        changes = self.spark.read.schema("zone long, period date, exact decimal(38,10), extreme double").parquet(self.path)
        exact, extreme = F.sum("exact").cast("double"), F.sum("extreme")
        totals = changes.groupBy("zone", "period").agg(F.coalesce(exact + extreme, exact, extreme, F.lit(0.0)).alias("billed"))
        rows = billing.area_period_grid(summary, "zone", changes, a).join(totals, ["zone", "period"], "left")
        return rows.select("zone", "period", "demand_m3", rnd(F.coalesce("billed", F.lit(0.0)), 0).alias("billed"))


def zone_losses(totals: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Commercial losses from the totals of billed value."""
    return billing.price_losses(totals.withColumnRenamed("billed", "billed_value"), "zone", a.price)
