"""How loss figures changed as late bills arrived.

A month's loss is first worked out soon after the month ends and falls as more bills come in;
it can also move when a cell of an earlier sheet row arrives late and replaces the one counted
so far.  Each month is looked at some months after its end, with only the cells delivered by
then, beside today's figure.

One pass over the cells gives all of these: per subscription and month, one aggregate for each
date takes the earliest sheet row among the cells known by then.  The aggregates combine on
each partition before the shuffle, so the data moves once, whatever the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.numeric import rnd
from aqueduct.operators.billing import area_period_grid, area_sums
from aqueduct.params import DEFAULTS, Assumptions


def as_of(months_after: int) -> Column:
    """The first day of the month that lies so many whole months after ``period`` has ended."""
    return F.add_months("period", months_after + 1)


def winners_by_date(candidates: DataFrame, months_after: Sequence[int]) -> DataFrame:
    """Per subscription and month: the amount as known on each date (``after_<n>``, null if none) and today (``final``)."""
    loaded = F.col("loaded_at").cast("timestamp_ntz")  # wall-clock time, whatever the session's zone
    known = [F.min_by("amount", F.when(loaded < as_of(n).cast("timestamp_ntz"), F.col("row_id"))).alias(f"after_{n}") for n in months_after]
    return candidates.groupBy("subscription_id", "period").agg(F.min_by("amount", "row_id").alias("final"), *known)


def loss_restatements(candidates: DataFrame, summary: DataFrame, links: DataFrame, assignment: DataFrame,
                      months_after: Sequence[int] = (1, 2, 3, 6, 12), a: Assumptions = DEFAULTS) -> DataFrame:
    """Network loss per month as it looked on each date, beside today's.

    ``candidates`` are the value cells that compete for the ledger, with ``loaded_at``.  A month
    without cells by then has billed nothing and counts as lost in full.
    """
    winners = winners_by_date(candidates, months_after)
    names = ["final", *[f"after_{n}" for n in months_after]]
    sums = area_sums(winners, links, assignment, "zone", *names)
    zones = area_period_grid(summary, "zone", winners, a).join(sums, ["zone", "period"], "left")
    totals = zones.groupBy("period").agg(F.sum(F.col("demand_m3") * F.lit(float(a.price))).alias("expected"),
                                         *[F.sum(rnd(F.coalesce(F.col(c), F.lit(0.0)), 0)).alias(c) for c in names])
    dates = F.array(*[F.struct(F.lit(n).alias("months_after"), as_of(n).cast("timestamp").alias("as_of"), F.col(f"after_{n}").alias("billed_value"))
                      for n in months_after])
    return totals.select("period", "expected", "final", F.inline(dates)).select(
        "period", "months_after", "as_of", "billed_value", (F.col("expected") - F.col("billed_value")).alias("loss"),
        (F.col("expected") - F.col("final")).alias("final_loss"))
