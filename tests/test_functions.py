import datetime as dt

import pytest
from pyspark.sql import functions as F

from aqueduct.functions import numeric, status, text
from aqueduct.functions.periods import parse_period_label

JAN_2023 = dt.date(2023, 1, 1)


@pytest.mark.parametrize("label", ["01/23", "1/23", "01/2023", "2023-01", "Jan-23", "Jan-2023", "Jan 2023",
                                   "January 2023", "2023-01-15", "2023/01/15", "2023-01-01 00:00:00", "1/15/23",
                                   "15/01/2023", "2023-01-01T08:30", "JAN-23", "january 2023"])
def test_labels_naming_january_2023(label):
    assert parse_period_label(label) == JAN_2023


@pytest.mark.parametrize("label", ["Notes", "Unnamed: 0", "Meter1", "13/23", "Subscription Number", "Total",
                                   "", "2023-02-30", "Janu 2023", "January-23", "Sept 2023", "٠١/٢٣"])
def test_labels_naming_no_period(label):
    assert parse_period_label(label) is None


def test_month_first_wins_over_day_first():
    assert parse_period_label("02/01/2023") == dt.date(2023, 2, 1)
    assert parse_period_label("2/29/24") == dt.date(2024, 2, 1)
    assert parse_period_label("2/29/23") is None


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_cell_text_classes(spark):
    values = ["12", " 12 ", "12.7", "-3.5", ".5", "1e3", "12.", "B-12", "1,200", "inf", "1d", "NaN", "N/A", "",
              " ", None, "#N/A", "abc"]
    missing = _eval(spark, values, text.is_missing)
    numeric_ = _eval(spark, values, text.is_numeric)
    keys = _eval(spark, values, text.parse_key)
    amounts = _eval(spark, values, text.parse_amount)
    assert missing == [False] * 11 + [True] * 6 + [False]
    assert numeric_ == [True] * 7 + [False] * 11
    assert keys == [12, 12, 12, -3, 0, 1000, 12] + [None] * 11
    assert amounts == [12.0, 12.0, 12.7, -3.5, 0.5, 1000.0, 12.0] + [0.0] * 11


def test_link_keys_blank_become_zero(spark):
    assert _eval(spark, [None, " ", "NA", "7.9", "x"], text.parse_key_or_zero) == [0, 0, 0, 7, None]


@pytest.mark.parametrize("raw,expected", [
    ("water meter", "Legal"), ("\tmeter", "Legal"), (" Water Meter ", "Legal"), ("water meter ", "Legal"),
    ("WATER-METER", "Legal"), ("illegal_connection", "Illegal"), ("NON USER\t", "Non-user"), ("non-user", "Non-user"),
    (None, "No Data"), ("", "No Data"), ("  \t", "No Data"), ("illegal", "Unexpected"),
    ("water  meter", "Unexpected"), ("ＷＡＴＥＲ ＭＥＴＥＲ", "Unexpected"),
    ("demolished", "Unexpected"), ("N/A", "Unexpected"),
])
def test_status_classification(spark, raw, expected):
    assert _eval(spark, [raw], status.user_type) == [expected]


def test_rounding_is_half_even_and_never_negative_zero(spark):
    df = spark.createDataFrame([(250.0, -0.4, 0.05, 148.5, 1234.5)], "a double, b double, c double, d double, e double")
    row = df.select(numeric.rnd(F.col("a"), -2), numeric.rnd(F.col("b"), 0), numeric.rnd(F.col("c"), 1),
                    numeric.rnd(F.col("d"), 0), numeric.rnd(F.col("e"), -3)).first()
    assert list(row) == [200.0, 0.0, 0.0, 148.0, 1000.0]
    assert str(row[1]) == "0.0"


def test_percentages_are_zero_when_the_whole_is_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (1.0, 3.0)], "p double, w double")
    got = [r[0] for r in df.select(numeric.pct_or_zero(F.col("p"), F.col("w"), 1)).collect()]
    assert got == [0.0, 33.3]


def test_keys_of_any_length_are_truncated_exactly(spark):
    cells = {
        "12.9999999999999999": (12, True), "12.0000001": (12, True), "-12.7": (-12, True), ".7": (0, True), "-.5": (0, True), "+8.": (8, False),
        "1234567890123456789.99": (1234567890123456789, True), "99999999999999999999": (None, False), "1.25e1": (12, True), "1.20e1": (12, False),
        "125e-1": (12, True), "-0.0125E3": (-12, True), "1e18": (10**18, False), "1e999999999": (None, False), "0e5": (0, False), "5e-999": (0, True), "x": (None, False),
    }
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    found = {r.cell: (r.key, r.part) for r in df.select("cell", text.parse_key(F.col("cell")).alias("key"), text.is_fractional(F.col("cell")).alias("part")).collect()}
    assert found == cells
