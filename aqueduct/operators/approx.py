"""Sketch-based dashboard figures over the whole ledger.

Distinct subscriptions use HyperLogLog++ (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable aggregates, so they run map-side and shuffle only small sketches
however many rows an area holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.operators.attribution import with_attribution


def attributed_volume(volume: DataFrame, links: DataFrame, assignment: DataFrame) -> DataFrame:
    """Volume-ledger rows that reach a zone: ``subscription_id, period, zone, amount``."""
    rows = with_attribution(volume, links, assignment, "volume")
    return rows.where(F.col("reason").isNull()).select("subscription_id", "period", "zone", "amount")


def approx_billed_subscriptions(volume: DataFrame, links: DataFrame, assignment: DataFrame,
                                rsd: float = 0.005) -> DataFrame:
    """Estimated distinct subscriptions with volume above 0, per zone and period."""
    rows = attributed_volume(volume, links, assignment).where(F.col("amount") > 0)
    return (rows.groupBy("zone", "period")
            .agg(F.approx_count_distinct("subscription_id", rsd).cast("double").alias("subscriptions")))


def approx_consumption_quantiles(volume: DataFrame, links: DataFrame, assignment: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Per zone: number of attributed monthly volumes and their approximate median and 90th percentile."""
    rows = attributed_volume(volume, links, assignment)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (rows.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("zone", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
