"""Where to send inspectors: silent meters, blocks that bill too little, buildings without an account.

Each list comes from sums per block or per subscription; buildings are never paired
with subscriptions, so the placeholder block costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.numeric import rnd
from aqueduct.functions.status import ILLEGAL, LEGAL
from aqueduct.operators.billing import exact_sum, linked_block_sums, month_number, subscription_owners
from aqueduct.params import DEFAULTS, Assumptions


def block_connection_gaps(valid: DataFrame, links: DataFrame, volume: DataFrame) -> DataFrame:
    """Per block: its buildings beside its subscriptions, and how many legal buildings lack an account."""
    surveyed = (valid.where(F.col("block_id").isNotNull()).groupBy("block_id")
                .agg(F.min_by("zone", "row_id").alias("zone"), F.count(F.lit(1)).alias("buildings"),
                     F.count_if(F.col("user_type") == LEGAL).alias("legal_buildings"),
                     F.count_if(F.col("user_type") == ILLEGAL).alias("illegal_buildings")))
    billed = volume.where(F.col("volume") > 0).select("subscription_id").distinct().withColumn("billed", F.lit(True))
    linked = (links.where(F.col("block_id").isNotNull()).select("subscription_id", "block_id")
              .join(billed, "subscription_id", "left").groupBy("block_id")
              .agg(F.count(F.lit(1)).alias("subscriptions"), F.count("billed").alias("billed_subscriptions")))
    counts = ("buildings", "legal_buildings", "illegal_buildings", "subscriptions", "billed_subscriptions")
    zero = F.lit(0).cast("long")
    return (surveyed.join(linked, "block_id", "full")
            .select("block_id", "zone", *[F.coalesce(c, zero).alias(c) for c in counts])
            .withColumn("pairs", F.col("buildings") * F.col("subscriptions"))
            .withColumn("legal_without_account", F.greatest(F.col("legal_buildings") - F.col("subscriptions"), zero)))


def stopped_meters(volume: DataFrame, links: DataFrame, assignment: DataFrame, months: int = 3) -> DataFrame:
    """Subscriptions once billed for water, then for nothing in the ledger's last ``months`` months or more."""
    latest = volume.agg(F.max("period")).scalar()
    silent = (month_number(latest) - month_number(F.col("last_billed"))).cast("int")
    stopped = (volume.where(F.col("volume") > 0).groupBy("subscription_id")
               .agg(F.max("period").alias("last_billed"), (exact_sum("volume") / F.count(F.lit(1))).alias("mean_m3"))
               .withColumn("months_silent", silent).where(F.col("months_silent") >= months))
    return (stopped.join(subscription_owners(links, assignment), "subscription_id", "left")
            .select("subscription_id", "last_billed", "months_silent", "mean_m3", "block_id", "zone"))


def block_billing_shortfall(assignment: DataFrame, links: DataFrame, volume: DataFrame, share: float = 0.5,
                            a: Assumptions = DEFAULTS) -> DataFrame:
    """Blocks billed less per resident than ``share`` of their zone's median, and the monthly volume they are short of it.

    The median is the lower of the two middle values where the number of blocks is even;
    blocks that were billed nothing count too.
    """
    months = volume.agg(F.count_distinct("period")).scalar()
    billed = linked_block_sums(volume, links, "volume").groupBy("block_id").agg(exact_sum("volume").alias("volume"))
    per_resident = F.try_divide(F.coalesce("volume", F.lit(0.0)), months) / F.col("residents")
    blocks = (assignment.where(F.col("zone").isNotNull())
              .select("block_id", "zone", (F.col("buildings") * F.lit(float(a.floors)) * F.lit(float(a.people))).alias("residents"))
              .join(billed, "block_id", "left")
              .select("block_id", "zone", "residents", rnd(per_resident, 3).alias("m3_per_resident")))
    medians = blocks.groupBy("zone").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY m3_per_resident)").alias("zone_median"))
    return (blocks.join(medians, "zone").where(F.col("m3_per_resident") < F.lit(float(share)) * F.col("zone_median"))
            .select("block_id", "zone", "residents", "m3_per_resident", "zone_median",
                    ((F.col("zone_median") - F.col("m3_per_resident")) * F.col("residents")).alias("missing_m3")))
