"""Read-only analysis jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the utility's reports.  Each builds its plan from a
:class:`~aqueduct.plans.model.WaterModel`, so shared steps (cleaning, ledger,
block assignment) are written once and planned identically everywhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators import approx, attribution, billing, demand, inspection, ledger, links, population, restatements, spatial, survey
from aqueduct.functions.numeric import pct_or_zero
from aqueduct.params import DEFAULTS, Assumptions
from aqueduct.plans.model import WaterModel

LEVELS = ("zone", "dma")
MEASURES = ("volume", "value")

# Default map origin for the hexagon grid (degrees).
HEX_ORIGIN = (32.48, 29.96)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def model(spark: SparkSession, folder: str, a: Assumptions = DEFAULTS) -> WaterModel:
    return WaterModel.from_folder(spark, folder, a)


# --- survey and population -------------------------------------------------------------------

def zone_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Population and legal / illegal / non-user split per zone."""
    return model(spark, folder).summary("zone")


def dma_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Population and legal / illegal / non-user split per district metered area."""
    return model(spark, folder).summary("dma")


def network_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Network population and population-weighted shares at zone and at dma level."""
    return population.network_user_totals(model(spark, folder).valid)


def unexpected_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Unrecognised survey statuses with their row counts, for the survey team."""
    return survey.unexpected_statuses(model(spark, folder).survey_raw)


def list_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Zones and dmas holding a surveyed building, in first-seen order."""
    return survey.list_areas(model(spark, folder).valid)


def survey_quality_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone survey data-quality counts."""
    return survey.survey_quality_by_zone(model(spark, folder).survey_raw)


# --- demand -----------------------------------------------------------------------------------

def network_monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumption of everyone surveyed, users and non-users alike."""
    return demand.network_consumption(model(spark, folder).valid)


def zone_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand of legal and illegal users per zone."""
    return model(spark, folder).demand("zone")


def dma_monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand of legal and illegal users per dma."""
    return model(spark, folder).demand("dma")


def demand_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Zone demand as a row per month and a column per zone."""
    return demand.demand_matrix(model(spark, folder).demand("zone"), "zone")


SCENARIO_LITRES = (100.0, 150.0, 200.0, 250.0)
SCENARIO_VARIATIONS = (0.0, 0.5, 1.0, 1.5, 2.0)


def demand_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Zone monthly demand under a grid of litres-per-person and seasonal-variation settings."""
    m = model(spark, folder)
    return demand.demand_scenarios(m.summary("zone"), "zone", list(SCENARIO_LITRES), list(SCENARIO_VARIATIONS))


# --- billing against demand -------------------------------------------------------------------

def zone_volume_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billed volume against demand per zone and month."""
    return model(spark, folder).volume_billing("zone")


def dma_volume_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billed volume against demand per dma and month."""
    return model(spark, folder).volume_billing("dma")


def zone_commercial_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against billed revenue per zone and month, and the commercial loss."""
    return model(spark, folder).losses("zone")


def dma_commercial_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Expected against billed revenue per dma and month, and the commercial loss."""
    return model(spark, folder).losses("dma")


def total_losses_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Commercial loss over all areas per month, at zone and at dma level."""
    m = model(spark, folder)
    return _union([m.total_losses(level) for level in LEVELS])


def average_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Mean monthly loss per area and for the network, over the whole billed range."""
    m = model(spark, folder)
    return _union([billing.average_losses(m.losses(level), level).select(F.lit(level).alias("level"), "*")
                   for level in LEVELS])


def average_losses_in_range(spark: SparkSession, folder: str, start: str = "2024-01-01",
                            end: str = "2024-06-01") -> DataFrame:
    """Mean monthly loss per zone and in total over an inclusive range of months."""
    losses = billing.in_periods(model(spark, folder).losses("zone"), start, end)
    return billing.average_losses(losses, "zone", area_name="zone")


def selected_losses(spark: SparkSession, folder: str, zones: tuple[int, ...] = (1, 2, 3),
                    start: str = "2023-04-01", end: str = "2023-09-01") -> DataFrame:
    """Losses of chosen zones and months with the unnarrowed network total per month."""
    return billing.selected_losses(model(spark, folder).losses("zone"), "zone", list(zones), start, end)


def pct_billed_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded percentage billed per zone, year and month of year."""
    return billing.pct_billed_by_year(model(spark, folder).volume_billing("zone"), "zone")


SCENARIO_PRICES = (1.5, 2.0, 2.5, 3.0, 4.0)


def loss_price_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Zone losses recomputed under several flat prices per m³."""
    return billing.loss_price_scenarios(model(spark, folder).losses("zone"), "zone", list(SCENARIO_PRICES))


def network_billing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """All billed volume per month against the whole surveyed population's consumption."""
    m = model(spark, folder)
    return billing.network_billing_gap(m.volume, demand.network_consumption(m.valid))


def network_assumption_scenarios(spark: SparkSession, folder: str, floors: tuple[float, ...] = (1.5, 1.63, 2.0),
                                 people: tuple[float, ...] = (5.0, 5.65, 6.0), litres: tuple[float, ...] = (120, 150, 180)) -> DataFrame:
    """Network population, consumption and percentage billed under each combination of household assumptions."""
    m = model(spark, folder)
    scenarios = demand.consumption_scenarios(m.valid, list(floors), list(people), list(litres))
    return billing.network_billing_gap(m.volume, scenarios, "floors", "people", "litres", "population").select(
        "floors", "people", "litres", "period", "population", "consumption_m3", "pct_billed")


def loss_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's network loss as it looked 1, 2, 3, 6 and 12 months after the month ended, beside today's."""
    m = model(spark, folder)
    return restatements.loss_restatements(ledger.ledger_candidates(m.value_raw), m.summary("zone"), m.links, m.assignment, a=m.a)


def area_series(m: WaterModel, level: str, areas: tuple[int, ...] | None = None, start: str | None = None,
                end: str | None = None) -> DataFrame:
    """Long-form data of the three area charts: demand vs billed, expected vs billed, loss vs total.

    ``areas`` and the inclusive range of months narrow the series of areas; ``total_loss``
    (null area) is narrowed by the range alone.
    """
    losses = m.losses(level)

    def series(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        chosen = df if areas is None else df.where(F.col(level).isin(*areas))
        return chosen.select(F.col(level).alias("area"), "period", F.explode(F.array(*[
            F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("s")).select("s.series", "area", "period", "s.value")

    totals = billing.total_losses(losses, level).select(
        F.lit("total_loss").alias("series"), F.lit(None).cast("long").alias("area"), "period", F.col("total_loss").alias("value"))
    return billing.in_periods(_union([series(m.volume_billing(level), ("demand_m3", "billed_m3")),
                                      series(losses, ("expected_value", "billed_value", "loss")), totals]), start, end)


def comparison_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data of every zone and month under the default assumptions."""
    return area_series(model(spark, folder), "zone").withColumnRenamed("area", "zone")


CHOSEN_ASSUMPTIONS = Assumptions(floors=2.0, people=5.0, litres=170, variation=0.5, price=5.0)


def chosen_area_series(spark: SparkSession, folder: str, level: str = "dma", areas: tuple[int, ...] | None = (1, 2, 3, 6, 7),
                       start: str | None = "2023-10-01", end: str | None = "2024-03-01",
                       a: Assumptions = CHOSEN_ASSUMPTIONS) -> DataFrame:
    """Chart data for a user's own level, areas, range of months and assumptions."""
    return area_series(model(spark, folder, a), level, areas, start, end)


# Column labels of the wide period report, by measure.
REPORT_LABELS = {
    "billed_m3": "Volume Billed",
    "demand_m3": "Water Demand",
    "pct_billed": "% Billed",
    "billed_value": "Total Billed EGP",
    "expected_value": "Expected EGP Value",
    "pct_billed_value": "% Billed in EGP",
    "loss": "Commercial Losses",
}


def period_report(spark: SparkSession, folder: str, level: str = "zone") -> DataFrame:
    """A row per ``mm/yy`` period and a ``<label> - <area>`` column per measure and area.

    Only the area ids (pivot values) reach the driver; the table is pivoted in Spark.
    """
    m = model(spark, folder)
    vb = m.volume_billing(level).select(level, "period", "billed_m3", "pct_billed")
    cl = m.losses(level)
    rows = cl.join(vb, [level, "period"], "full")
    areas = [r[0] for r in m.summary(level).select(level).orderBy(level).collect()]
    wide = rows.groupBy("period").pivot(level, areas).agg(*[F.first(c).alias(c) for c in REPORT_LABELS])
    cols = [F.date_format("period", "MM/yy").alias("period_label"), "period"]
    for c, label in REPORT_LABELS.items():
        cols += [F.col(f"`{a}_{c}`").alias(f"{label} - {a}") for a in areas]
    return wide.select(*cols).orderBy("period")


# --- blocks and attribution -------------------------------------------------------------------

def block_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Billed volume and value per linked block and month, before area attribution."""
    m = model(spark, folder)
    return billing.block_totals(m.links, m.volume, m.value)


def block_area_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The zone and dma each surveyed block is billed to, with its building and zone counts."""
    return model(spark, folder).assignment.select("block_id", "first_row_id", "zone", "dma", "buildings", "zone_count")


def blocks_spanning_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks over two or more zones whose whole volume goes to one zone."""
    m = model(spark, folder)
    return attribution.blocks_spanning_zones(m.assignment, m.links, m.volume)


def block_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per surveyed block and month: first building's attributes with volume and value."""
    m = model(spark, folder)
    return attribution.block_ledger(m.assignment, m.links, m.volume, m.value)


def building_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid building paired with every linked subscription of its block."""
    m = model(spark, folder)
    return attribution.building_subscriptions(m.valid, m.links)


def subscription_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription and month: volume, value, block, zone and dma."""
    m = model(spark, folder)
    return attribution.subscription_history(m.volume, m.value, m.links, m.assignment)


def unattributed_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Billed amounts that reach no zone, by measure, month and reason."""
    m = model(spark, folder)
    return _union([attribution.unattributed_bills(m.ledger(x), m.links, m.assignment, x) for x in MEASURES])


def billing_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed plus unattributed bills against the ledger total, per measure and month."""
    m = model(spark, folder)
    return _union([attribution.conservation_check(m.ledger(x), m.links, m.assignment, x) for x in MEASURES])


# --- ingest quality ---------------------------------------------------------------------------

def discarded_duplicate_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscription: cells discarded because an earlier sheet row gave the same month."""
    m = model(spark, folder)
    return _union([ledger.discarded_duplicate_bills(m.raw_bills(x), x) for x in MEASURES])


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sheet header with the month it names and how many sheets use it."""
    m = model(spark, folder)
    return ledger.period_labels([m.volume_raw, m.value_raw])


def non_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every present but non-numeric amount, billing subscription number and link key."""
    from aqueduct.functions.text import is_non_numeric

    m = model(spark, folder)
    parts = []
    for measure in MEASURES:
        raw = m.raw_bills(measure)
        source = F.lit(f"billed_{measure}").alias("source")
        amounts = (ledger.non_numeric_amounts(raw)
                   .select(source, "row_id", F.col("period_label").alias("column"), "raw_value"))
        subs = (raw.where(is_non_numeric(F.col("subscription_number")))
                .select("row_id", "subscription_number").dropDuplicates(["row_id"])
                .select(source, "row_id", F.lit("subscription_number").alias("column"),
                        F.col("subscription_number").alias("raw_value")))
        parts += [amounts, subs]
    parts.append(links.bad_link_cells(m.links_raw).select(
        F.lit("subscription_blocks").alias("source"), "row_id", "column", "raw_value"))
    return _union(parts)


def billing_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered sheet: row, cell, header, blank, bad-cell and repeat counts."""
    m = model(spark, folder)
    return _union([ledger.billing_quality_by_file(m.raw_bills(x), x) for x in MEASURES])


def link_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of what cleaning did to the link sheet."""
    return links.link_quality_report(model(spark, folder).links_raw)


def list_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger's months in order, with the default first and last."""
    m = model(spark, folder)
    return _union([ledger.list_periods(m.ledger(x), x) for x in MEASURES])


def late_bill_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per measure and month: cells, cells over sixty days late and the longest delay."""
    m = model(spark, folder)
    return _union([ledger.late_bill_arrivals(m.raw_bills(x), x) for x in MEASURES])


# --- maps -------------------------------------------------------------------------------------

def building_points(spark: SparkSession, folder: str) -> DataFrame:
    """A map point per valid building with its categories and WKT."""
    return spatial.building_points(model(spark, folder).valid)


def map_center(spark: SparkSession, folder: str) -> DataFrame:
    """Mean longitude and latitude of located valid buildings."""
    return spatial.map_center(model(spark, folder).valid)


def map_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of valid buildings."""
    return spatial.map_extent(model(spark, folder).valid)


def hex_density(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings per 50-metre hexagon for all buildings and each user type, with density classes."""
    lon0, lat0 = HEX_ORIGIN
    return spatial.hex_density(model(spark, folder).valid, lon0, lat0, 50.0)


# --- sketches ---------------------------------------------------------------------------------

def approx_billed_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct billed subscriptions per zone and month."""
    m = model(spark, folder)
    return approx.approx_billed_subscriptions(m.volume, m.links, m.assignment)


def approx_consumption_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly billed volume per zone."""
    m = model(spark, folder)
    return approx.approx_consumption_quantiles(m.volume, m.links, m.assignment)


# --- planning views ---------------------------------------------------------------------------

def dma_loss_ranking(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Dmas ranked by mean monthly commercial loss over a range, with the loss per resident.

    The ranking window runs over one row per dma (already aggregated), never
    over bills, so it stays small however large the ledger grows.
    """
    from pyspark.sql import Window

    m = model(spark, folder)
    losses = billing.in_periods(m.losses("dma"), start, end)
    per_dma = losses.groupBy("dma").agg(F.avg("loss").alias("mean_loss"), F.count(F.lit(1)).alias("months"))
    people = m.summary("dma").select("dma", "population")
    rows = per_dma.join(people, "dma")
    per_person = F.when(F.col("population") > 0, F.col("mean_loss") / F.col("population"))
    return rows.select(
        "dma", "months", "population", F.col("mean_loss").alias("average_loss"),
        per_person.alias("loss_per_person"),
        F.rank().over(Window.orderBy(F.desc("mean_loss"), "dma")).alias("rank"),
    )


def zone_loss_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and month: the loss, its change from the previous month and a three-month trailing mean."""
    return billing.loss_trend(model(spark, folder).losses("zone"), "zone")


def dma_loss_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per dma and month: the loss, its change from the previous month and a three-month trailing mean."""
    return billing.loss_trend(model(spark, folder).losses("dma"), "dma")


def zone_demand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's modelled monthly demand as a share of the whole surveyed network's consumption.

    The shares of a month add up to less than 100 where non-users, buildings
    without a zone and rounding keep demand below consumption.
    """
    m = model(spark, folder)
    consumption = demand.network_consumption(m.valid).select("month", "consumption_m3")
    return (m.demand("zone").join(consumption, "month")
            .select("zone", "month", "demand_m3", "consumption_m3",
                    pct_or_zero(F.col("demand_m3"), F.col("consumption_m3"), 1).alias("share_pct")))


# --- inspections --------------------------------------------------------------------------------

def block_connection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each block's buildings beside its subscriptions: buildings without an account, accounts without a building."""
    m = model(spark, folder)
    return inspection.block_connection_gaps(m.valid, m.links, m.volume)


def stopped_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions that were billed for water and then fell silent for three months or more."""
    m = model(spark, folder)
    return inspection.stopped_meters(m.volume, m.links, m.assignment)


def block_billing_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks billed less than half their zone's median volume per resident."""
    m = model(spark, folder)
    return inspection.block_billing_shortfall(m.assignment, m.links, m.volume)
