import datetime as dt

import pytest

from aqueduct.operators import billing, demand, population, spatial, survey
from aqueduct.plans.model import WaterModel

from worked_example import ASSUMPTIONS, write_tables

JAN23, FEB23, JAN24 = dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("example"))
    write_tables(spark, folder)
    return WaterModel.from_folder(spark, folder, ASSUMPTIONS)


def rows(df, *key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r[:len(key) or 2]))


def test_unexpected_status_is_quarantined(model):
    assert [tuple(r) for r in survey.quarantined_buildings(model.survey_raw).collect()] == [(8, "demolished")]


def test_zone_user_summary(model):
    assert rows(model.summary("zone")) == [
        (1, 5, 200.0, 50.0, 25.0, 25.0, 100, 50, 50),
        (2, 3, 200.0, 66.7, 33.3, 0.0, 133, 66, 0),
        (3, 1, 0.0, 0.0, 0.0, 100.0, 0, 0, 0),
    ]


def test_network_totals(model):
    zone = [r for r in population.network_user_totals(model.valid, ASSUMPTIONS).collect() if r["level"] == "zone"][0]
    assert tuple(zone)[1:] == (400.0, 50.0, 25.0, 25.0)


def test_profile_and_network_consumption(model):
    got = rows(demand.network_consumption(model.valid, ASSUMPTIONS))
    assert [r[1] for r in got] == [126, 126, 126, 144, 162, 162, 180, 180, 180, 144, 126, 126]
    assert [r[2] for r in got] == [2000, 1800, 2000, 2200, 2500, 2400, 2800, 2800, 2700, 2200, 1900, 2000]
    assert [r[3] for r in got] == [2000, 2000, 2000, 2200, 2500, 2500, 2800, 2800, 2800, 2200, 2000, 2000]


def test_billing_and_losses(model):
    vb = {(r[0], r[1]): tuple(r[2:]) for r in model.volume_billing("zone").collect()}
    cl = {(r[0], r[1]): tuple(r[2:]) for r in model.losses("zone").collect()}
    expected = {
        (1, JAN23): (250, 600, 41.7, 2254, 6000, 37.6, 3746),
        (1, FEB23): (185, 500, 37.0, 1665, 5000, 33.3, 3335),
        (1, JAN24): (275, 600, 45.8, 2475, 6000, 41.2, 3525),
        (2, JAN23): (400, 800, 50.0, 3600, 8000, 45.0, 4400),
        (2, FEB23): (800, 700, 114.3, 7200, 7000, 102.9, -200),
        (2, JAN24): (450, 800, 56.2, 4050, 8000, 50.6, 3950),
        (3, JAN23): (5, 0, 0.0, 45, 0, 0.0, -45),
        (3, FEB23): (5, 0, 0.0, 45, 0, 0.0, -45),
        (3, JAN24): (5, 0, 0.0, 45, 0, 0.0, -45),
    }
    assert set(vb) == set(expected) == set(cl)
    for key, (m3, dem, pct, egp, exp_v, pct_v, loss) in expected.items():
        assert vb[key] == (m3, dem, pct), key
        assert cl[key] == (egp, dem, exp_v, pct_v, loss), key


def test_total_and_average_losses(model):
    totals = rows(model.total_losses("zone"))
    assert [r[2] for r in sorted(totals, key=lambda r: r[1])] == [8101, 3090, 7430]
    avg = {r[0]: r[1] for r in billing.average_losses(model.losses("zone"), "zone").collect()}
    assert avg == {1: 4000, 2: 3000, 3: 0, None: 6000}


def test_selection_never_narrows_the_total(model):
    sel = billing.selected_losses(model.losses("zone"), "zone", [1], None, None).collect()
    assert sorted(r["total_loss"] for r in sel) == [3090, 7430, 8101]


def test_pct_billed_by_year(model):
    got = {(r[0], r[1], r[2]): r[3] for r in billing.pct_billed_by_year(model.volume_billing("zone"), "zone").collect()}
    assert got[(2, 2023, 1)] == 50.0 and got[(2, 2024, 1)] == 56.25


def test_zero_price_gives_zero_percent_and_minus_billed_loss(model):
    zero = billing.loss_price_scenarios(model.losses("zone"), "zone", [0.0]).collect()
    assert all(r["pct_billed_value"] == 0.0 for r in zero)
    by_key = {(r["zone"], r["period"]): r for r in zero}
    assert by_key[(1, JAN23)]["loss"] == -2254 and by_key[(1, JAN23)]["pct_billed_value"] == 0.0


def test_map_center_and_extent(model):
    c = spatial.map_center(model.valid).first()
    assert round(c["lon"], 6) == 31.20218 and round(c["lat"], 6) == 30.00145 and c["buildings"] == 10
    e = spatial.map_extent(model.valid).first()
    assert round(e["lon_range"], 6) == 0.005 and round(e["lat_range"], 6) == 0.004


def test_hex_cells_count_every_located_building(model):
    cells = spatial.hex_density(model.valid, 31.2, 30.0).collect()
    per_type = {}
    for r in cells:
        per_type[r["user_type"]] = per_type.get(r["user_type"], 0) + r["buildings"]
        assert 1 <= r["density_class"] <= 5
    assert per_type == {"All": 10, "Legal": 5, "Illegal": 2, "Non-user": 2}
