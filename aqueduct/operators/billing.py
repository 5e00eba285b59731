"""From the ledgers to billed volume and value per block and per area, set against demand.

Attribution follows the utility's rule: a ledger row reaches a block through
its subscription's link, and a block is billed wholly to the area of its
first valid building (smallest ``row_id``).  Bills with no link, whose block
has no valid building, or whose first building has no area, reach no area;
:func:`unattributed_bills` accounts for them.

Plan shape: the links (one row per subscription) join the block assignment
(one row per block), which gives every subscription its owner.  The ledger
(one row per subscription and month) joins these owners once and is summed to
areas with a partial aggregate; it is never shuffled by block, where unlinked
rows and the placeholder block would pile up.  No step joins buildings to
subscriptions, so nothing fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.functions.numeric import pct_or_zero, rnd
from aqueduct.operators.demand import area_demand
from aqueduct.params import DEFAULTS, Assumptions


def block_assignment(valid: DataFrame) -> DataFrame:
    """Per non-null block: its first valid building's attributes, its building and zone counts.

    ``min_by(column, row_id)`` picks the first building's values with a partial
    aggregate, so the placeholder block that many buildings share costs no
    more than any other; columns a job does not use are pruned away.
    """
    firsts = [F.min_by(c, "row_id").alias(c) for c in ("zone", "dma", "x", "y", "status", "user_type")]
    return (valid.where(F.col("block_id").isNotNull())
            .groupBy("block_id")
            .agg(F.min("row_id").alias("first_row_id"), *firsts,
                 F.count(F.lit(1)).alias("buildings"), F.count_distinct("zone").alias("zone_count")))


def ledger_periods(*ledgers: DataFrame) -> Column:
    """The sorted distinct periods of the ledgers, as a scalar subquery.

    Periods are calendar months, so the array stays a few dozen entries long
    whatever the data size; it is computed once and used as a constant.
    """
    periods = None
    for ledger in ledgers:
        p = ledger.select("period")
        periods = p if periods is None else periods.unionByName(p)
    return periods.agg(F.array_sort(F.collect_set("period"))).scalar()


# Amounts are summed as decimals: the sum is then exact and independent of the order
# in which partitions combine, so rounding a total that lies on .5 is reproducible.
EXACT = "decimal(38,10)"
# From here on doubles have no fraction. Such amounts could overflow a decimal sum.
WHOLE_DOUBLES = float(2**53)


def exact_sum(c: str) -> Column:
    """Sum of amounts as a double, rounded once.

    Amounts of 2**53 and more are added as doubles, so no numeric text stops a job; one beyond
    a double's range is infinite, and so is its total.
    """
    ordinary = F.abs(F.col(c)) < WHOLE_DOUBLES
    exact = F.sum(F.when(ordinary, F.col(c)).cast(EXACT)).cast("double")
    extreme = F.sum(F.when(~ordinary, F.col(c)))
    return F.coalesce(exact + extreme, exact, extreme)


def subscription_owners(links: DataFrame, assignment: DataFrame) -> DataFrame:
    """Per linked subscription: its block and the zone and dma that block is billed to.

    ``has_building`` is null where the block has no valid building.
    """
    owners = assignment.select("block_id", "zone", "dma", F.lit(True).alias("has_building"))
    return links.select("subscription_id", "block_id").join(owners, "block_id", "left")


def linked_block_sums(ledger: DataFrame, links: DataFrame, amount: str) -> DataFrame:
    """Ledger amounts summed per (block_id, period) over linked subscriptions; unlinked rows drop out."""
    return (ledger.select("subscription_id", "period", amount)
            .join(links.select("subscription_id", "block_id"), "subscription_id")
            .groupBy("block_id", "period")
            .agg(exact_sum(amount).alias(amount)))


def block_totals(links: DataFrame, volume: DataFrame, value: DataFrame) -> DataFrame:
    """Volume and value per linked block and period, 0 where nothing was billed.

    Every block in the links gets every period of either ledger: the period list
    is a scalar subquery exploded per block, so the grid needs no join.
    """
    vol = linked_block_sums(volume, links, "volume")
    val = linked_block_sums(value, links, "value")
    grid = (links.select("block_id").distinct()
            .select("block_id", F.explode(ledger_periods(volume, value)).alias("period")))
    return (grid.join(vol, ["block_id", "period"], "left").join(val, ["block_id", "period"], "left")
            .select("block_id", "period",
                    F.coalesce("volume", F.lit(0.0)).alias("volume"),
                    F.coalesce("value", F.lit(0.0)).alias("value")))


def area_sums(ledger: DataFrame, links: DataFrame, assignment: DataFrame, level: str, *amounts: str) -> DataFrame:
    """Unrounded ledger amounts per (area, period) for blocks whose first building has an area."""
    owners = subscription_owners(links, assignment).where(F.col(level).isNotNull())
    return (ledger.select("subscription_id", "period", *amounts)
            .join(owners.select("subscription_id", level), "subscription_id")
            .groupBy(level, "period")
            .agg(*[exact_sum(c).alias(c) for c in amounts]))


def area_period_grid(summary: DataFrame, level: str, ledger: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Every area of the summary against every ledger period, with that month's demand.

    Area demand has a row per area and month of year; joining it on the month to
    the ledger's distinct periods yields every (area, period) pair as an equi-join.
    The distinct periods come from the same ledger aggregate the billed sums use,
    so Spark computes that aggregate once and reuses its shuffle output.
    """
    demand = area_demand(summary, level, a).select(level, "month", "demand_m3")
    periods = ledger.select("period").distinct().withColumn("month", F.month("period"))
    return demand.join(periods, "month").select(level, "period", "demand_m3")


def volume_billing(summary: DataFrame, level: str, volume: DataFrame, links: DataFrame,
                   assignment: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Billed m³ against demand per area and period, with the percentage billed (uncapped)."""
    billed = area_sums(volume, links, assignment, level, "volume")
    rows = area_period_grid(summary, level, volume, a).join(billed, [level, "period"], "left")
    billed_m3 = rnd(F.coalesce(F.col("volume"), F.lit(0.0)), 0)
    return (rows.select(level, "period", billed_m3.alias("billed_m3"), "demand_m3")
            .withColumn("pct_billed", pct_or_zero(F.col("billed_m3"), F.col("demand_m3"), 1)))


def commercial_losses(summary: DataFrame, level: str, value: DataFrame, links: DataFrame,
                      assignment: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Expected revenue (demand times price) against billed value per area and period, and the loss.

    The loss may be negative where more was billed than the model expects.
    """
    billed = area_sums(value, links, assignment, level, "value")
    rows = area_period_grid(summary, level, value, a).join(billed, [level, "period"], "left")
    return price_losses(rows.select(level, "period", rnd(F.coalesce(F.col("value"), F.lit(0.0)), 0)
                                    .alias("billed_value"), "demand_m3"), level, a.price)


def price_losses(rows: DataFrame, level: str, price: float) -> DataFrame:
    """Add ``expected_value``, ``pct_billed_value`` and ``loss`` at one flat price per m³."""
    expected = F.col("demand_m3") * F.lit(float(price))
    return (rows.withColumn("expected_value", expected)
            .withColumn("pct_billed_value", pct_or_zero(F.col("billed_value"), F.col("expected_value"), 1))
            .withColumn("loss", F.col("expected_value") - F.col("billed_value"))
            .select(level, "period", "billed_value", "demand_m3", "expected_value", "pct_billed_value", "loss"))


def loss_price_scenarios(losses: DataFrame, level: str, prices: list[float]) -> DataFrame:
    """Losses recomputed at each flat price, one plan: the price list is exploded per loss row."""
    rows = losses.select(level, "period", "billed_value", "demand_m3",
                         F.explode(F.array(*[F.lit(float(p)) for p in prices])).alias("price"))
    expected = F.col("demand_m3") * F.col("price")
    return rows.select(
        "price", level, "period", expected.alias("expected_value"),
        pct_or_zero(F.col("billed_value"), expected, 1).alias("pct_billed_value"),
        (expected - F.col("billed_value")).alias("loss"),
    )


def total_losses(losses: DataFrame, level: str) -> DataFrame:
    """Loss summed over every area for each period; area selections never narrow it."""
    return (losses.groupBy("period").agg(F.sum("loss").alias("total_loss"))
            .select(F.lit(level).alias("level"), "period", "total_loss"))


def average_losses(losses: DataFrame, level: str, area_name: str = "area") -> DataFrame:
    """Mean monthly loss per area and for the network, rounded half to even to thousands.

    The network row is the mean of the per-period totals, not a sum of the
    rounded area means.
    """
    per_area = (losses.groupBy(level).agg(rnd(F.avg("loss"), -3).alias("average_loss"))
                .select(F.col(level).alias(area_name), "average_loss"))
    network = (total_losses(losses, level).agg(rnd(F.avg("total_loss"), -3).alias("average_loss"))
               .select(F.lit(None).cast("long").alias(area_name), "average_loss"))
    return per_area.unionByName(network)


def in_periods(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Rows whose period lies in the inclusive range; a missing end leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("period") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("period") <= F.lit(end).cast("date"))
    return df.where(cond)


def selected_losses(losses: DataFrame, level: str, areas: list[int], start: str | None, end: str | None) -> DataFrame:
    """Losses of chosen areas and months, each with the network total that no selection narrows."""
    totals = total_losses(losses, level).select("period", "total_loss")
    chosen = in_periods(losses.where(F.col(level).isin(*areas)), start, end)
    return chosen.select(level, "period", "loss").join(totals, "period").select(level, "period", "loss", "total_loss")


def pct_billed_by_year(volume_billing_rows: DataFrame, level: str) -> DataFrame:
    """Unrounded percentage billed per area, year and month of year, from the rounded comparison."""
    return volume_billing_rows.select(
        level, F.year("period").alias("year"), F.month("period").alias("month"),
        pct_or_zero(F.col("billed_m3"), F.col("demand_m3")).alias("pct"),
    )


def network_billing_gap(volume: DataFrame, consumption: DataFrame, *scenario: str) -> DataFrame:
    """All billed volume per month, linked or not, against the whole population's consumption.

    ``scenario`` names further columns of ``consumption``, which may hold several rows a month.
    """
    billed = volume.groupBy("period").agg(rnd(exact_sum("volume"), 0).alias("billed_m3"))
    return (billed.withColumn("month", F.month("period"))
            .join(consumption.select("month", "consumption_m3", *scenario), "month")
            .select(*scenario, "period", "billed_m3", "consumption_m3",
                    pct_or_zero(F.col("billed_m3"), F.col("consumption_m3"), 1).alias("pct_billed")))


def month_number(period: Column) -> Column:
    """Months since year 0, so that calendar months one apart differ by exactly 1."""
    return F.year(period) * 12 + F.month(period)


def loss_trend(losses: DataFrame, level: str, months: int = 3) -> DataFrame:
    """Each area's loss beside the previous calendar month's and a trailing mean over ``months`` months.

    The window is partitioned by area and ranges over calendar months, not
    rows: a month with no row leaves ``previous_loss`` null and shortens the
    trailing mean instead of pulling in an older month.  It runs over one row
    per area and month, which the loss job has already aggregated, so no
    window partition grows with the number of bills.
    """
    by_month = Window.partitionBy(level).orderBy("month_number")
    rows = losses.select(level, "period", "loss", month_number(F.col("period")).alias("month_number"))
    previous = F.max("loss").over(by_month.rangeBetween(-1, -1))
    return rows.select(
        level, "period", "loss",
        previous.alias("previous_loss"),
        (F.col("loss") - previous).alias("loss_change"),
        F.avg("loss").over(by_month.rangeBetween(-(months - 1), 0)).alias("trailing_mean_loss"),
        F.count(F.lit(1)).over(by_month.rangeBetween(-(months - 1), 0)).alias("trailing_months"),
    )
