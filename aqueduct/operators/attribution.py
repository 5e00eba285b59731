"""Following each bill to its block and area: histories, ledgers per block, and what never arrives.

These views explain the area totals.  They use the same attribution rule as
:mod:`aqueduct.operators.billing`, and the conservation check proves that
attributed plus unattributed bills add up to the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.operators.billing import area_sums, block_totals, linked_block_sums, subscription_owners

REASONS = ("no_link", "no_building", "no_zone")


def with_attribution(ledger: DataFrame, links: DataFrame, assignment: DataFrame, amount: str) -> DataFrame:
    """Each ledger row with its block, its block's zone and why it reaches no zone (null if it does)."""
    owners = subscription_owners(links, assignment).drop("dma").withColumn("linked", F.lit(True))
    rows = (ledger.select("subscription_id", "period", F.col(amount).alias("amount"))
            .join(owners, "subscription_id", "left"))
    reason = (F.when(F.col("linked").isNull(), F.lit("no_link"))
              .when(F.col("has_building").isNull(), F.lit("no_building"))
              .when(F.col("zone").isNull(), F.lit("no_zone")))
    return rows.withColumn("reason", reason)


def unattributed_bills(ledger: DataFrame, links: DataFrame, assignment: DataFrame, measure: str) -> DataFrame:
    """Per period and reason: ledger rows that reach no zone and their unrounded amount."""
    rows = with_attribution(ledger, links, assignment, measure).where(F.col("reason").isNotNull())
    return (rows.groupBy("period", "reason")
            .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("amount").alias("amount"))
            .select(F.lit(measure).alias("measure"), "period", "reason", "subscriptions", "amount"))


def conservation_check(ledger: DataFrame, links: DataFrame, assignment: DataFrame, measure: str,
                       rel_tol: float = 1e-9, abs_tol: float = 1e-6) -> DataFrame:
    """Per period: ledger total against zone-attributed plus unattributed amounts.

    The three sides come from three separate plans (the ledger itself, the
    zone sums behind the area reports, and the unattributed report), so the
    check catches a bill counted twice or lost by either path.
    """
    total = ledger.groupBy("period").agg(F.sum(measure).alias("ledger_total"))
    attributed = (area_sums(ledger, links, assignment, "zone", measure)
                  .groupBy("period").agg(F.sum(measure).alias("attributed")))
    missing = (unattributed_bills(ledger, links, assignment, measure)
               .groupBy("period").agg(F.sum("amount").alias("unattributed")))
    rows = (total.join(attributed, "period", "left").join(missing, "period", "left")
            .select("period", "ledger_total",
                    F.coalesce("attributed", F.lit(0.0)).alias("attributed"),
                    F.coalesce("unattributed", F.lit(0.0)).alias("unattributed")))
    gap = F.abs(F.col("ledger_total") - (F.col("attributed") + F.col("unattributed")))
    balanced = gap <= F.lit(rel_tol) * F.abs(F.col("ledger_total")) + F.lit(abs_tol)
    return rows.select(F.lit(measure).alias("measure"), "period", "ledger_total", "attributed", "unattributed",
                       balanced.alias("balanced"))


def subscription_history(volume: DataFrame, value: DataFrame, links: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per subscription and month: both measures side by side with block, zone and dma."""
    both = (volume.select("subscription_id", "period", "volume")
            .join(value.select("subscription_id", "period", "value"), ["subscription_id", "period"], "full"))
    return (both.join(subscription_owners(links, assignment), "subscription_id", "left")
            .select("subscription_id", "period", "volume", "value", "block_id", "zone", "dma"))


def block_ledger(assignment: DataFrame, links: DataFrame, volume: DataFrame, value: DataFrame) -> DataFrame:
    """Per surveyed block and period: the first building's attributes with volume and value.

    A surveyed block that no link names keeps one row with null period and amounts.
    """
    totals = block_totals(links, volume, value)
    return (assignment.join(totals, "block_id", "left")
            .select("block_id", "first_row_id", "zone", "dma", "x", "y", "status", "user_type",
                    "period", "volume", "value"))


def blocks_spanning_zones(assignment: DataFrame, links: DataFrame, volume: DataFrame) -> DataFrame:
    """Blocks whose valid buildings lie in two or more zones, with all their volume billed to one."""
    per_block = (linked_block_sums(volume, links, "volume")
                 .groupBy("block_id").agg(F.sum("volume").alias("volume_total")))
    return (assignment.where(F.col("zone_count") >= 2)
            .join(per_block, "block_id", "left")
            .select("block_id", F.col("zone").alias("assigned_zone"), "zone_count", "buildings",
                    F.coalesce("volume_total", F.lit(0.0)).alias("volume_total")))


def building_subscriptions(valid: DataFrame, links: DataFrame) -> DataFrame:
    """Every valid building paired with every linked subscription of its block (many to many).

    The pairing is the result itself, so a placeholder block shared by many
    buildings and subscriptions yields all its pairs; adaptive execution
    splits such a skewed block across tasks rather than one task taking it.
    """
    return (valid.select("row_id", "block_id")
            .join(links.select("block_id", "subscription_id"), "block_id", "left")
            .select("row_id", "block_id", "subscription_id"))
