"""Jobs without DuckDB SQL, checked against brute-force recomputation in plain Python."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from aqueduct.functions.periods import parse_period_label
from aqueduct.params import DEFAULTS
from aqueduct.plans import analysis
from aqueduct.plans.model import WaterModel


def test_demand_scenarios_equal_the_model_run_per_setting(spark, small):
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in analysis.demand_scenarios(spark, small).collect()}
    assert len(got) == 4 * 5 * len({k[2] for k in got}) * 12
    for litres in (100.0, 250.0):
        for variation in (0.0, 1.5):
            m = WaterModel.from_folder(spark, small, DEFAULTS.replace(litres=litres, variation=variation))
            for r in m.demand("zone").collect():
                assert got[(litres, variation, r["zone"], r["month"])] == (r["lpd"], r["demand_m3"])


def test_flat_year_has_one_lpd(spark, small):
    rows = analysis.demand_scenarios(spark, small).where("variation = 0 AND litres = 150").collect()
    assert {r["lpd"] for r in rows} == {148.0}


def test_demand_matrix_is_the_pivoted_demand(spark, small):
    wide = analysis.demand_matrix(spark, small).toPandas().set_index("month")
    long = analysis.zone_monthly_demand(spark, small).toPandas()
    for r in long.itertuples():
        assert wide.loc[r.month, f"zone_{r.zone}"] == r.demand_m3
    assert list(wide.index) == list(range(1, 13))


def test_comparison_series_carries_the_source_columns(spark, small):
    series = analysis.comparison_series(spark, small).toPandas()
    losses = analysis.zone_commercial_losses(spark, small).toPandas()
    billed = analysis.zone_volume_billing(spark, small).toPandas()
    assert sorted(series["series"].unique()) == ["billed_m3", "billed_value", "demand_m3", "expected_value", "loss",
                                                 "total_loss"]
    assert (series["series"] == "loss").sum() == len(losses) and (series["series"] == "billed_m3").sum() == len(billed)
    total = series[series["series"] == "total_loss"].set_index("period")["value"]
    assert total.to_dict() == pytest.approx(losses.groupby("period")["loss"].sum().to_dict())


def test_period_report_has_a_column_per_measure_and_zone(spark, small):
    report = analysis.period_report(spark, small)
    zones = [r[0] for r in analysis.zone_user_summary(spark, small).select("zone").collect()]
    assert len(report.columns) == 2 + 7 * len(zones)
    assert report.count() == analysis.list_periods(spark, small).where("measure = 'value'").count()


def test_period_report_holds_each_zones_own_figures(spark, small):
    columns = {
        "Volume Billed": "billed_m3",
        "Water Demand": "demand_m3",
        "% Billed": "pct_billed",
        "Total Billed EGP": "billed_value",
        "Expected EGP Value": "expected_value",
        "% Billed in EGP": "pct_billed_value",
        "Commercial Losses": "loss",
    }
    figures = {}
    for table in (analysis.zone_volume_billing(spark, small), analysis.zone_commercial_losses(spark, small)):
        for r in table.collect():
            figures.setdefault((r.period, r.zone), {}).update(r.asDict())
    for row in analysis.period_report(spark, small).collect():
        cells = row.asDict()
        assert cells.pop("period_label") == f"{row.period:%m/%y}"
        period = cells.pop("period")
        for name, value in cells.items():
            label, zone = name.rsplit(" - ", 1)
            assert value == figures.get((period, int(zone)), {}).get(columns[label]), (period, name)


def test_block_ledger_joins_assignment_to_block_totals(spark, small):
    ledger = analysis.block_ledger(spark, small).toPandas()
    totals = analysis.block_totals(spark, small).toPandas()
    assignment = analysis.block_area_assignment(spark, small).toPandas()
    linked = set(totals["block_id"])
    n_periods = totals["period"].nunique()
    expected_rows = sum(n_periods if b in linked else 1 for b in assignment["block_id"])
    assert len(ledger) == expected_rows
    merged = ledger.dropna(subset=["period"]).merge(totals, on=["block_id", "period"], suffixes=("", "_t"))
    assert (merged["volume"] == merged["volume_t"]).all() and (merged["value"] == merged["value_t"]).all()


def test_building_points_write_plain_wkt(spark, small):
    for r in analysis.building_points(spark, small).collect():
        if r["lon"] is None or r["lat"] is None:
            assert r["wkt"] is None
        else:
            lon, lat = r["wkt"][len("POINT ("):-1].split(" ")
            assert float(lon) == r["lon"] and float(lat) == r["lat"] and "E" not in r["wkt"]


def test_hex_density_classes_follow_the_rule(spark, small):
    cells = analysis.hex_density(spark, small).toPandas()
    for user_type, group in cells.groupby("user_type"):
        lo, hi = group["buildings"].min(), group["buildings"].max()
        expected = 1 + ((5 * (group["buildings"] - lo)) // (hi - lo + 1))
        assert (group["density_class"] == expected).all()
    located = analysis.building_points(spark, small).where("lon IS NOT NULL AND lat IS NOT NULL").count()
    assert cells[cells["user_type"] == "All"]["buildings"].sum() == located


def test_quantiles_are_within_tolerance(spark, small):
    got = analysis.approx_consumption_quantiles(spark, small).toPandas().set_index("zone")
    m = WaterModel.from_folder(spark, small)
    from aqueduct.operators.approx import attributed_volume
    values = attributed_volume(m.volume, m.links, m.assignment).toPandas()
    for zone, group in values.groupby("zone"):
        v = sorted(group["amount"])
        n = len(v)
        assert got.loc[zone, "n"] == n
        for f, col in ((0.5, "p50"), (0.9, "p90")):
            q = got.loc[zone, col]
            below = sum(x < q for x in v)
            at_most = sum(x <= q for x in v)
            nearest = v[max(0, math.ceil(f * n) - 1)]
            assert (below <= f * n + 0.01 * n and at_most >= f * n - 0.01 * n) or abs(q - nearest) <= 0.02 * abs(nearest)


def test_billing_quality_counts_by_brute_force(spark, small):
    got = analysis.billing_quality_by_file(spark, small).toPandas().set_index(["measure", "source_file"])
    raw = pd.read_parquet(f"{small}/billed_volume.parquet")
    distinct = raw.drop_duplicates(["row_id", "period_label"])
    for name, sheet in distinct.groupby("source_file"):
        row = got.loc[("volume", name)]
        named = sheet["period_label"].map(parse_period_label).notna()
        assert row["sheet_rows"] == sheet["row_id"].nunique()
        assert row["period_cells"] == named.sum()
        assert row["non_date_headers"] == sheet.loc[~named, "period_label"].nunique()
        assert row["repeated_deliveries"] == (raw["source_file"] == name).sum() - len(sheet)


def test_dma_ranking_orders_by_mean_loss(spark, small):
    ranking = analysis.dma_loss_ranking(spark, small).toPandas().sort_values("rank")
    losses = analysis.dma_commercial_losses(spark, small).toPandas()
    means = losses.groupby("dma")["loss"].mean()
    assert ranking["average_loss"].tolist() == pytest.approx(sorted(means, reverse=True))
    assert ranking["rank"].tolist() == sorted(ranking["rank"].tolist())


def test_zone_demand_share(spark, small):
    rows = analysis.zone_demand_share(spark, small).collect()
    for r in rows:
        expected = 0.0 if r["consumption_m3"] == 0 else r["demand_m3"] / r["consumption_m3"] * 100
        assert r["share_pct"] == pytest.approx(expected, abs=0.05)
    by_month = {}
    for r in rows:
        by_month[r["month"]] = by_month.get(r["month"], 0) + r["demand_m3"]
    consumption = {r["month"]: r["consumption_m3"] for r in analysis.network_monthly_consumption(spark, small).collect()}
    assert all(by_month[m] <= consumption[m] + 100 * len(rows) for m in by_month)


def test_link_sheet_counts_add_up(spark, small):
    r = analysis.link_quality_report(spark, small).first()
    links = WaterModel.from_folder(spark, small).links.count()
    assert r["subscriptions"] == links
    assert r["rows"] == r["non_numeric_rows"] + r["later_duplicates"] + r["subscriptions"]


def test_non_numeric_amounts_are_counted_as_zero(spark, small):
    from aqueduct.operators import ledger
    m = WaterModel.from_folder(spark, small)
    bad = ledger.period_cells(m.volume_raw).where(F.col("raw_amount").isNotNull()).join(
        ledger.non_numeric_amounts(m.volume_raw).select("row_id", "period_label"), ["row_id", "period_label"])
    winners = bad.select("row_id", "period").join(m.volume, ["row_id", "period"])
    assert bad.count() > 0
    assert {r["volume"] for r in winners.collect()} <= {0.0}
