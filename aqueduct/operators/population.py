"""Population and user-type split per area (zone or dma), and network-wide totals.

Each valid building houses ``floors * people`` residents.  User shares are
taken over surveyed buildings only (No Data is left out of the denominator
but its residents still count).  Displayed figures are rounded half to even:
population to hundreds and shares to tenths; head counts are derived from
the rounded figures and truncated, as the planning tables show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.numeric import ratio_or_zero, rnd
from aqueduct.functions.status import ILLEGAL, LEGAL, NON_USER
from aqueduct.params import DEFAULTS, Assumptions

TYPE_COLUMNS = (("legal", LEGAL), ("illegal", ILLEGAL), ("non_user", NON_USER))


def area_counts(valid: DataFrame, level: str, a: Assumptions = DEFAULTS) -> DataFrame:
    """Per non-null area: buildings, count per user type and unrounded population and shares.

    One aggregate with conditional counts, so the survey is shuffled once per level.
    """
    ut = F.col("user_type")
    counts = (valid.where(F.col(level).isNotNull())
              .groupBy(F.col(level).alias("area"))
              .agg(F.count(F.lit(1)).alias("buildings"),
                   *[F.count_if(ut == t).alias(name) for name, t in TYPE_COLUMNS]))
    surveyed = F.col("legal") + F.col("illegal") + F.col("non_user")
    pop = F.col("buildings") * F.lit(float(a.floors)) * F.lit(float(a.people))
    return counts.select(
        "area", "buildings", "legal", "illegal", "non_user", pop.alias("pop"),
        *[(ratio_or_zero(F.col(name), surveyed) * F.lit(100.0)).alias(f"{name}_share")
          for name, _ in TYPE_COLUMNS],
    )


def user_summary(valid: DataFrame, level: str, a: Assumptions = DEFAULTS, keep_unrounded: bool = False) -> DataFrame:
    """Rounded population, shares and head counts per area, keyed by the level's name.

    ``keep_unrounded`` also returns ``pop`` and the unrounded ``*_share`` columns
    that network totals are weighted by.
    """
    names = [name for name, _ in TYPE_COLUMNS]
    unrounded = ["pop"] + [f"{n}_share" for n in names]
    rounded = area_counts(valid, level, a).select(
        F.col("area").alias(level), "buildings", rnd(F.col("pop"), -2).alias("population"),
        *[rnd(F.col(f"{n}_share"), 1).alias(f"{n}_pct") for n in names],
        *unrounded,
    )
    heads = [(F.col("population") * F.col(f"{n}_pct") / F.lit(100.0)).cast("long").alias(f"{n}_people")
             for n in names]
    return rounded.select(level, "buildings", "population", *[f"{n}_pct" for n in names], *heads,
                          *(unrounded if keep_unrounded else []))


def network_user_totals(valid: DataFrame, a: Assumptions = DEFAULTS) -> DataFrame:
    """Network population and population-weighted shares, once per level.

    Weighted from unrounded inputs; shares are null when the network has no people.
    """
    parts = []
    for level in ("zone", "dma"):
        c = area_counts(valid, level, a)
        total_pop = F.sum("pop")
        parts.append(c.agg(
            rnd(total_pop, -2).alias("population"),
            *[rnd(F.try_divide(F.sum(F.col(f"{name}_share") * F.col("pop")), F.when(total_pop != 0, total_pop)), 1)
              .alias(f"{name}_pct") for name, _ in TYPE_COLUMNS],
        ).select(F.lit(level).alias("level"), "*"))
    return parts[0].unionByName(parts[1])
