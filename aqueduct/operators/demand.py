"""Seasonal demand: litres per person per day by month, and monthly m³ per area and network-wide.

The seasonal profile is a twelve-row calendar dimension: each month's share
of yearly consumption blended with the flat mean (``variation`` 0 is flat,
1 the factors as they are, 2 doubles the swing), turned into litres per
person per day.  It is attached to area rows with ``explode`` over a literal
array, so it never needs a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.numeric import rnd
from aqueduct.params import DEFAULTS, Assumptions


def profile_entries(a: Assumptions = DEFAULTS) -> Column:
    """An array of twelve ``(month, days, factor)`` structs, January first."""
    return F.array(*[
        F.struct(F.lit(m).alias("month"), F.lit(d).alias("days"), F.lit(float(f)).alias("factor"))
        for m, (d, f) in enumerate(zip(a.days, a.factors), start=1)
    ])


def lpd_expr(factor: Column, litres: Column, variation: Column, mean: Column) -> Column:
    """``rnd(((1 - variation) * mean + variation * factor) * litres * 12, 0)``, in that order."""
    blended = (F.lit(1.0) - variation) * mean + variation * factor
    return rnd(blended * litres * F.lit(12.0), 0)


def with_profile(df: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Repeat each row once per month with ``month``, ``days`` and ``lpd`` columns."""
    exploded = df.withColumn("_m", F.explode(profile_entries(a)))
    lpd = lpd_expr(F.col("_m.factor"), F.lit(float(a.litres)), F.lit(float(a.variation)), F.lit(a.mean_factor))
    return (exploded
            .withColumn("month", F.col("_m.month"))
            .withColumn("days", F.col("_m.days"))
            .withColumn("lpd", lpd)
            .drop("_m"))


def seasonal_profile(spark, a: Assumptions = DEFAULTS) -> DataFrame:
    """The twelve-month profile: ``month, days, factor, lpd``."""
    base = spark.range(1).select(F.explode(profile_entries(a)).alias("m")).select("m.*")
    lpd = lpd_expr(F.col("factor"), F.lit(float(a.litres)), F.lit(float(a.variation)), F.lit(a.mean_factor))
    return base.withColumn("lpd", lpd)


def demand_expr(population: Column, non_user_pct: Column, lpd: Column, days: Column) -> Column:
    """m³ a month for legal and illegal users, rounded to hundreds, evaluated left to right."""
    return rnd(population * (F.lit(1.0) - non_user_pct / F.lit(100.0)) * lpd * days / F.lit(1000.0), -2)


def area_demand(summary: DataFrame, level: str, a: Assumptions = DEFAULTS) -> DataFrame:
    """Monthly demand per area from a rounded user summary: ``level, month, days, lpd, demand_m3``."""
    rows = with_profile(summary.select(level, "population", "non_user_pct"), a)
    return rows.select(
        level, "month", "days", "lpd",
        demand_expr(F.col("population"), F.col("non_user_pct"), F.col("lpd"), F.col("days")).alias("demand_m3"),
    )


def network_consumption(valid: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Monthly m³ of everyone in the survey, including non-users and buildings with no area.

    ``consumption_m3`` uses each month's true days; ``consumption_m3_31`` uses 31
    days in every month, which is how the original planning sheet computed it.
    """
    people = valid.agg((F.count(F.lit(1)) * F.lit(float(a.floors)) * F.lit(float(a.people))).alias("p"))
    rows = with_profile(people, a)

    def m3(days: Column) -> Column:
        return rnd(F.col("lpd") * F.col("p") * days / F.lit(1000.0), -2)

    return rows.select("month", "lpd", m3(F.col("days")).alias("consumption_m3"),
                       m3(F.lit(31)).alias("consumption_m3_31"))


def consumption_scenarios(valid: DataFrame, floors: list[float], people: list[float], litres: list[float],
                          a: Assumptions = DEFAULTS) -> DataFrame:
    """Network population and monthly consumption for every (floors, people, litres), from one count of the buildings."""
    def options(name: str, values: list[float]) -> Column:
        return F.explode(F.array(*[F.lit(float(v)) for v in values])).alias(name)

    rows = valid.agg(F.count(F.lit(1)).alias("buildings"))
    for name, values in (("floors", floors), ("people", people), ("litres", litres)):
        rows = rows.select("*", options(name, values))
    rows = rows.select("floors", "people", "litres", (F.col("buildings") * F.col("floors") * F.col("people")).alias("residents"),
                       F.inline(profile_entries(a)))
    lpd = lpd_expr(F.col("factor"), F.col("litres"), F.lit(float(a.variation)), F.lit(a.mean_factor))
    return rows.select("floors", "people", "litres", "month", rnd(F.col("residents"), -2).alias("population"),
                       rnd(lpd * F.col("residents") * F.col("days") / F.lit(1000.0), -2).alias("consumption_m3"))


def demand_scenarios(summary: DataFrame, level: str, litres: list[float], variations: list[float],
                     a: Assumptions = DEFAULTS) -> DataFrame:
    """Area demand for every (litres, variation) pair, as one plan over the summary.

    The scenario grid and the calendar are literal arrays exploded per area row,
    so the whole grid costs one pass over the (small) summary.
    """
    grid = F.array(*[F.struct(F.lit(float(li)).alias("litres"), F.lit(float(v)).alias("variation"))
                     for li in litres for v in variations])
    rows = (summary.select(level, "population", "non_user_pct", F.explode(grid).alias("s"))
            .withColumn("_m", F.explode(profile_entries(a))))
    lpd = lpd_expr(F.col("_m.factor"), F.col("s.litres"), F.col("s.variation"), F.lit(a.mean_factor))
    rows = rows.select(F.col("s.litres").alias("litres"), F.col("s.variation").alias("variation"), level,
                       F.col("_m.month").alias("month"), F.col("_m.days").alias("days"), lpd.alias("lpd"),
                       "population", "non_user_pct")
    return rows.select("litres", "variation", level, "month", "lpd",
                       demand_expr(F.col("population"), F.col("non_user_pct"), F.col("lpd"), F.col("days"))
                       .alias("demand_m3"))


def demand_matrix(demand: DataFrame, level: str) -> DataFrame:
    """A row per month and a ``<level>_<id>`` column per area, for reports.

    The area ids become pivot values, so only that short list reaches the driver.
    """
    areas = [r[0] for r in demand.select(level).distinct().orderBy(level).collect()]
    wide = demand.groupBy("month").pivot(level, areas).agg(F.first("demand_m3"))
    return wide.select("month", *[F.col(f"`{v}`").alias(f"{level}_{v}") for v in areas]).orderBy("month")
