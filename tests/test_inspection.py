"""Inspection lists, extreme amounts and the header join, on small tables made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqueduct.operators import billing, inspection, ledger, spatial
from aqueduct.plans import analysis

LOADED = dt.datetime(2024, 2, 10, 8)
CELLS = "row_id long, source_file string, subscription_number string, period_label string, amount string, loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def town(spark):
    """Block 0 is the placeholder; subscription 5 is linked to a block without buildings, 6 to none."""
    valid = spark.createDataFrame(
        [(0, 0, 1, 9, "Legal"), (1, 0, 2, 9, "Legal"), (2, 0, 1, 9, "Illegal"), (3, 7, 1, 9, "Legal"), (4, 8, 1, 9, "Legal"), (5, None, 1, 9, "Legal")],
        "row_id long, block_id long, zone long, dma long, user_type string").withColumns({c: F.lit(None).cast("double") for c in ("x", "y")}).withColumn("status", F.lit(""))
    links = spark.createDataFrame([(1, 0), (2, 0), (3, 7), (5, 99)], "subscription_id long, block_id long")
    months = [dt.date(2023, m, 1) for m in range(1, 7)]
    rows = [(1, m, 30.0) for m in months] + [(3, m, 100.0) for m in months] + [(2, months[0], 4.0), (2, months[1], 6.0), (2, months[5], 0.0), (5, months[2], 1.0), (6, months[3], 1.0)]
    return valid, links, spark.createDataFrame(rows, "subscription_id long, period date, volume double")


def test_block_connection_gaps(town):
    got = {r["block_id"]: tuple(r)[1:] for r in inspection.block_connection_gaps(*town).collect()}
    assert got == {0: (1, 3, 2, 1, 2, 2, 6, 0), 7: (1, 1, 1, 0, 1, 1, 1, 0), 8: (1, 1, 1, 0, 0, 0, 0, 1), 99: (None, 0, 0, 0, 1, 1, 0, 0)}


def test_stopped_meters(town):
    valid, links, volume = town
    got = inspection.stopped_meters(volume, links, billing.block_assignment(valid)).collect()
    assert {tuple(r) for r in got} == {(2, dt.date(2023, 2, 1), 4, 5.0, 0, 1), (5, dt.date(2023, 3, 1), 3, 1.0, 99, None)}


def test_block_billing_shortfall(town):
    valid, links, volume = town
    got = inspection.block_billing_shortfall(billing.block_assignment(valid), links, volume).collect()
    # Per resident and month: block 0 has 190 / 6 / 27.6285 = 1.146, block 7 has 10.858, block 8 nothing.
    assert [(r["block_id"], r["m3_per_resident"], r["zone_median"]) for r in got] == [(8, 0.0, 1.146)]
    assert got[0]["missing_m3"] == pytest.approx(1.146 * 1.63 * 5.65)


def test_totals_survive_extreme_amounts(spark):
    rows = [("a", 0.1)] * 3 + [("b", 1e30), ("b", 2.5), ("c", float("inf")), ("d", None)]
    got = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(billing.exact_sum("v").alias("v")).collect()
    assert {r["k"]: r["v"] for r in got} == {"a": 0.3, "b": 1e30, "c": float("inf"), "d": None}


def test_coordinates_keep_every_digit(spark):
    values = [1.2345678901234568e-05, -1e-07, 12345678.9, 1e10, -1.5e21, 0.0, 31.25]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(spatial.plain_decimal(F.col("v"))).collect()
    assert [r[0] for r in got] == ["0.000012345678901234568", "-0.0000001", "12345678.9", "10000000000.0", "-1500000000000000000000.0", "0.0", "31.25"]


def test_cells_meet_their_headers_without_a_shuffle(spark):
    cells = spark.createDataFrame([(1, "s.csv", "7", "01/23", "x", LOADED), (1, "s.csv", "7", "01/23", "x", LOADED), (1, "s.csv", "7", "Notes", "y", LOADED)], CELLS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        parsed = ledger.parsed_cells(cells)
        assert "hashpartitioning(period_label" not in parsed._jdf.queryExecution().executedPlan().toString()
        assert {r["period_label"]: r["period"] for r in parsed.collect()} == {"01/23": dt.date(2023, 1, 1), "Notes": None}
        assert ledger.non_numeric_amounts(cells).count() == 1  # the second delivery is a copy
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_chosen_series_match_the_full_ones(spark, small):
    chosen = analysis.chosen_area_series(spark, small)
    assert {r[0] for r in chosen.select("series").distinct().collect()} <= {"demand_m3", "billed_m3", "expected_value", "billed_value", "loss", "total_loss"}
    whole = analysis.chosen_area_series(spark, small, areas=None, start=None, end=None)
    assert chosen.count() > 0 and chosen.exceptAll(whole).count() == 0
