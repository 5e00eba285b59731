"""Rounding and division helpers that keep the model's numbers exact.

The demand model rounds half to even on doubles at fixed decimal places
(tenths for shares, hundreds for populations and demand, thousands for
average losses).  Spark's ``round`` rounds half up, so rounding goes through
``rint``; ``+ 0.0`` turns a negative zero into a positive one so that equal
results compare and hash equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(c: Column, digits: int) -> Column:
    """Round ``c`` half to even at ``digits`` decimals; negative digits round left of the point.

    ``rnd(x, 1)`` is ``rint(x * 10) / 10`` and ``rnd(x, -2)`` is ``rint(x / 100) * 100``,
    in that operand order, because rounded values feed later steps.
    """
    if digits >= 0:
        scale = float(10**digits)
        return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
    scale = float(10 ** (-digits))
    return F.rint(c / F.lit(scale)) * F.lit(scale) + F.lit(0.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 where the denominator is 0 or either side is null."""
    return F.coalesce(F.try_divide(numerator, denominator).cast("double"), F.lit(0.0))


def pct_or_zero(part: Column, whole: Column, digits: int | None = None) -> Column:
    """``part / whole * 100``, optionally rounded half to even, or 0.0 when ``whole`` is 0."""
    pct = F.try_divide(part, whole).cast("double") * F.lit(100.0)
    if digits is not None:
        pct = rnd(pct, digits)
    return F.when(whole == 0, F.lit(0.0)).otherwise(F.coalesce(pct, F.lit(0.0)))
