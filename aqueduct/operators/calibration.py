"""Price and seasonal factors measured from the bills, to replace the assumed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.functions.numeric import ratio_or_zero
from aqueduct.operators.billing import exact_sum
from aqueduct.operators.demand import area_demand, profile_entries
from aqueduct.params import DEFAULTS, Assumptions


def measured_price(volume: DataFrame, value: DataFrame) -> DataFrame:
    """One row: money per m³ over all subscriptions and months with both a volume and a value above 0."""
    both = (volume.where("volume > 0").select("subscription_id", "period", "volume")
            .join(value.where("value > 0").select("subscription_id", "period", "value"), ["subscription_id", "period"]))
    return both.agg(ratio_or_zero(exact_sum("value"), exact_sum("volume")).alias("price"))


def measured_factors(volume: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Each month of the year with its share of a year's daily consumption; 0 for a month never billed.

    Years are averaged, so a month billed in two years counts no more than one billed once.
    """
    totals = (volume.groupBy("period").agg(exact_sum("volume").alias("total"))
              .groupBy(F.month("period").alias("month")).agg(F.avg("total").alias("mean_total")))
    calendar = volume.sparkSession.range(1).select(F.inline(profile_entries(a))).select("month", "days")
    daily = calendar.join(totals, "month", "left").select("month", (F.coalesce("mean_total", F.lit(0.0)) / F.col("days")).alias("daily"))
    year = F.sum("daily").over(Window.partitionBy())  # twelve rows
    return daily.select("month", "daily", ratio_or_zero(F.col("daily"), year).alias("factor"))


def recalculated_losses(losses: DataFrame, summary: DataFrame, level: str, measured: Assumptions) -> DataFrame:
    """Losses per area and month under measured assumptions, beside those in ``losses``."""
    demand = area_demand(summary, level, measured).select(level, "month", "demand_m3")
    rows = losses.select(level, "period", "billed_value", F.col("loss").alias("assumed_loss"), F.month("period").alias("month"))
    expected = F.col("demand_m3") * F.col("price")
    return (rows.join(demand, [level, "month"]).withColumn("price", F.lit(float(measured.price)))
            .select(level, "period", "price", "demand_m3", "billed_value", expected.alias("expected_value"),
                    (expected - F.col("billed_value")).alias("loss"), "assumed_loss"))
