"""Keeping a ledger current by appending, on cells made up for the tests."""

import datetime as dt
import os

import pytest

from aqueduct.operators.ledger import PeriodLabelConflict
from aqueduct.plans.ledger_store import LedgerStore, backfill_months, merge_delivery
from aqueduct.streaming.billing_stream import CELL_SCHEMA

LOADED = dt.datetime(2024, 1, 5)
JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def _cells(spark, *rows):
    return spark.createDataFrame([(r, "s.csv", "7", label, amount, LOADED) for r, label, amount in rows], CELL_SCHEMA)


@pytest.fixture
def store(spark, scratch):
    return LedgerStore(spark, f"{scratch}/ledger", "volume", compact_after=2)


def _rows(store):
    return sorted(tuple(r)[1:4] for r in store.read().collect())


def test_a_first_delivery_without_months_leaves_a_usable_ledger(spark, store):
    assert _rows(store) == []
    merge_delivery(store, _cells(spark, (1, "Notes", "moved out")))
    merge_delivery(store, _cells(spark, (1, "01/23", "4")))
    assert [tuple(r) for r in store.read().collect()] == [(7, JAN, 4.0, 1, "s.csv")]


def test_two_headers_for_one_month_are_refused(spark, store):
    with pytest.raises(PeriodLabelConflict, match="Jan-23"):
        merge_delivery(store, _cells(spark, (1, "01/23", "4"), (1, "Jan-23", "5")))


def test_a_header_that_clashes_with_an_earlier_delivery_is_refused(spark, store):
    merge_delivery(store, _cells(spark, (1, "2023-01", "4")))
    merge_delivery(store, _cells(spark, (2, "2023-01", "4"), (2, "2023-02", "1")))
    with pytest.raises(PeriodLabelConflict, match="'01/23' and '2023-01'"):
        merge_delivery(store, _cells(spark, (1, "01/23", "4")))
    assert _rows(store) == [(JAN, 4.0, 1), (FEB, 1.0, 2)]


def test_merges_append_and_compaction_changes_nothing(spark, store):
    for row, amount in ((5, "50"), (3, "30"), (4, "40")):
        before = {w.path: os.path.getmtime(w.path.removeprefix("file:")) for w in store.writes()}
        merge_delivery(store, _cells(spark, (row, "2023-01", amount)))
        assert all(os.path.getmtime(path.removeprefix("file:")) == t for path, t in before.items())
    assert [w.kind for w in store.writes()] == ["rows", "rows", "rows", "base"] and len(store.superseded()) == 3
    merge_delivery(store, _cells(spark, (1, "2023-01", "10")))
    assert _rows(store) == [(JAN, 10.0, 1)]


def test_a_backfill_empties_a_month_that_left_the_source(spark, store):
    merge_delivery(store, _cells(spark, (1, "2023-01", "4"), (1, "2023-02", "5"), (1, "2023-03", "6")))
    fixed = _cells(spark, (2, "2023-02", "7"), (2, "2023-03", "99"))
    for _ in range(2):
        backfill_months(store, fixed, "2023-01-01", "2023-02-01")
        assert _rows(store) == [(FEB, 7.0, 2), (dt.date(2023, 3, 1), 6.0, 1)]


def test_a_failed_write_loses_nothing_and_can_be_replayed(spark, store):
    merge_delivery(store, _cells(spark, (2, "2023-01", "4")), "first")
    merge_delivery(store, _cells(spark, (1, "2023-01", "8")), "second")
    os.remove(store.writes()[-1].path.removeprefix("file:") + "/_SUCCESS")  # as if the job had died before its end
    assert _rows(store) == [(JAN, 4.0, 2)]
    for _ in range(2):
        merge_delivery(store, _cells(spark, (1, "2023-01", "8")), "second")
        assert _rows(store) == [(JAN, 8.0, 1)]
    assert len([w for w in store.writes() if w.name == "second" and w.complete]) == 1
