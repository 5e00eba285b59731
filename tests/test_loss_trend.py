"""Loss trend per area: previous calendar month and trailing mean, checked by brute force."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aqueduct.operators import billing
from aqueduct.plans import analysis


def brute_force_trend(losses: pd.DataFrame, level: str, months: int = 3) -> dict:
    """Recompute the trend row by row from a plain table of (area, period, loss)."""
    by_key = {(r[level], r["period"].year * 12 + r["period"].month): r["loss"] for _, r in losses.iterrows()}
    out = {}
    for (area, n), loss in by_key.items():
        previous = by_key.get((area, n - 1))
        previous = None if previous is None or pd.isna(previous) else previous
        window = [by_key[(area, k)] for k in range(n - months + 1, n + 1) if (area, k) in by_key]
        present = [v for v in window if not pd.isna(v)]
        mean = sum(present) / len(present) if present else None
        change = None if previous is None or pd.isna(loss) else loss - previous
        out[(area, n)] = (previous, change, mean, len(window))
    return out


def assert_matches(got: pd.DataFrame, expected: dict, level: str) -> None:
    assert len(got) == len(expected)
    for _, r in got.iterrows():
        previous, change, mean, count = expected[(r[level], r["period"].year * 12 + r["period"].month)]
        for value, want in ((r["previous_loss"], previous), (r["loss_change"], change),
                            (r["trailing_mean_loss"], mean)):
            if want is None:
                assert pd.isna(value)
            else:
                assert value == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert r["trailing_months"] == count


def test_gap_months_and_year_boundary(spark):
    # Made-up losses: zone 1 skips March, zone 2 crosses a year end, zone 3 has a null loss.
    rows = [
        (1, dt.date(2024, 1, 1), 10.0), (1, dt.date(2024, 2, 1), 14.0), (1, dt.date(2024, 4, 1), 8.0),
        (1, dt.date(2024, 5, 1), 8.0),
        (2, dt.date(2023, 11, 1), -5.0), (2, dt.date(2023, 12, 1), 5.0), (2, dt.date(2024, 1, 1), 0.0),
        (3, dt.date(2024, 1, 1), None), (3, dt.date(2024, 2, 1), 3.0),
    ]
    losses = spark.createDataFrame(rows, "zone long, period date, loss double")
    got = billing.loss_trend(losses, "zone").toPandas()
    expected = brute_force_trend(pd.DataFrame(rows, columns=["zone", "period", "loss"]), "zone")
    assert_matches(got, expected, "zone")
    april = got[(got["zone"] == 1) & (got["period"] == dt.date(2024, 4, 1))].iloc[0]
    assert pd.isna(april["previous_loss"]) and april["trailing_months"] == 2
    january = got[(got["zone"] == 2) & (got["period"] == dt.date(2024, 1, 1))].iloc[0]
    assert january["previous_loss"] == 5.0 and january["trailing_mean_loss"] == 0.0


@pytest.mark.parametrize("level", ["zone", "dma"])
def test_trend_matches_brute_force_on_the_loss_job(spark, small, level):
    job = {"zone": analysis.zone_loss_trend, "dma": analysis.dma_loss_trend}[level]
    losses = {"zone": analysis.zone_commercial_losses, "dma": analysis.dma_commercial_losses}[level]
    plain = losses(spark, small).select(level, "period", "loss").toPandas()
    assert_matches(job(spark, small).toPandas(), brute_force_trend(plain, level), level)


def test_trend_keeps_every_loss_row(spark, odd):
    losses = analysis.zone_commercial_losses(spark, odd)
    trend = analysis.zone_loss_trend(spark, odd)
    assert trend.count() == losses.count()
    assert trend.select("zone", "period").distinct().count() == trend.count()


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(
    st.tuples(st.integers(1, 3), st.integers(0, 27)),
    st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)),
    max_size=40,
))
def test_random_tables_match_brute_force(spark, table):
    # Random losses over up to three areas and 28 months, with holes and nulls.
    rows = [(area, dt.date(2022 + n // 12, n % 12 + 1, 1), loss) for (area, n), loss in table.items()]
    losses = spark.createDataFrame(rows, "zone long, period date, loss double").repartition(3)
    got = billing.loss_trend(losses, "zone").toPandas()
    assert_matches(got, brute_force_trend(pd.DataFrame(rows, columns=["zone", "period", "loss"]), "zone"), "zone")
