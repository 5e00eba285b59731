import pytest
from pyspark.sql import functions as F

from aqueduct.operators import ledger
from aqueduct.plans import analysis
from aqueduct.plans.model import WaterModel
from aqueduct.sources import sheets, tables


def test_attributed_plus_unattributed_equals_ledger(spark, small, odd):
    for folder in (small, odd):
        assert all(r["balanced"] for r in analysis.billing_conservation_check(spark, folder).collect())


def test_shares_sum_to_100_or_0(spark, small):
    m = WaterModel.from_folder(spark, small)
    from aqueduct.operators.population import area_counts
    for r in area_counts(m.valid, "zone").collect():
        total = r["legal_share"] + r["illegal_share"] + r["non_user_share"]
        assert total == pytest.approx(100.0) or total == 0.0


def test_results_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in analysis.zone_commercial_losses(spark, small).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(tuple(r) for r in analysis.zone_commercial_losses(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_repeated_later_rows_change_no_ledger(spark, small):
    raw = tables.read_bills(spark, small, "volume")
    later = raw.withColumn("row_id", F.col("row_id") + F.lit(10**12)).withColumn("amount", F.lit("12345"))
    base = sorted(tuple(r) for r in ledger.build_ledger(raw).collect())
    grown = sorted(tuple(r) for r in ledger.build_ledger(raw.unionByName(later)).collect())
    assert base == grown


def test_two_headers_for_one_month_are_refused(spark):
    cells = spark.createDataFrame(
        [(1, "a.xlsx", "5", "01/23", "1", None), (1, "a.xlsx", "5", "2023-01-15", "2", None)],
        "row_id long, source_file string, subscription_number string, period_label string, amount string, "
        "loaded_at timestamp_ntz")
    with pytest.raises(ledger.PeriodLabelConflict, match="01/23.*2023-01-15|2023-01-15.*01/23"):
        ledger.check_period_labels(cells)


def test_other_extensions_are_refused():
    assert sheets.format_of("x/data.CSV") == "csv"
    assert sheets.format_of("x/data.Parquet") == "parquet"
    with pytest.raises(sheets.UnsupportedFormat, match="data.txt"):
        sheets.format_of("x/data.txt")


def test_periods_are_ranked_with_first_and_last(spark, small):
    rows = [r for r in analysis.list_periods(spark, small).collect() if r["measure"] == "volume"]
    rows.sort(key=lambda r: r["position"])
    assert rows[0]["is_first"] and rows[-1]["is_last"]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_approximate_counts_are_close(spark, small):
    m = WaterModel.from_folder(spark, small)
    from aqueduct.operators.approx import approx_billed_subscriptions, attributed_volume
    exact = {(r[0], r[1]): r[2] for r in attributed_volume(m.volume, m.links, m.assignment)
             .where("amount > 0").groupBy("zone", "period").agg(F.count_distinct("subscription_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in approx_billed_subscriptions(m.volume, m.links, m.assignment).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= max(3, 0.03 * n)


def test_no_row_at_a_time_python_in_the_flagship_plan(spark, small):
    plan = analysis.zone_commercial_losses(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
