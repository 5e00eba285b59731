import datetime as dt
import glob

from aqueduct.operators import ledger
from aqueduct.plans.ledger_store import LedgerStore
from aqueduct.streaming import billing_stream as bs

SCHEMA = bs.CELL_SCHEMA
T = dt.datetime(2024, 1, 5)


def _cells(spark, rows):
    return spark.createDataFrame([(r, "s.xlsx", sub, label, amount, T) for r, sub, label, amount in rows], SCHEMA)


def test_late_smaller_row_replaces_winner_and_restart_resumes(spark, scratch):
    # Made-up cells: row 7 arrives first, row 3 (an earlier sheet row) arrives late.
    first = [(7, "42", "Jan-23", "10"), (7, "42", "Feb-23", "abc"), (8, "43", "Jan-23", "5")]
    late = [(3, "42", "Jan-23", "99"), (7, "42", "Jan-23", "10"), (9, "42.0", "Jan-23", "1")]
    paths = {k: f"{scratch}/{k}" for k in ("landing", "ledger", "reports", "checkpoint")}

    _cells(spark, first).coalesce(1).write.mode("append").parquet(paths["landing"])
    bs.run_to_end(bs.start_ledger_stream(spark, paths["landing"], "volume", paths["ledger"], paths["reports"],
                                         paths["checkpoint"]))
    after_first = {(r[0], str(r[1])): (r[2], r[3]) for r in LedgerStore(spark, paths["ledger"], "volume").read().collect()}
    assert after_first == {(42, "2023-01-01"): (10.0, 7), (42, "2023-02-01"): (0.0, 7), (43, "2023-01-01"): (5.0, 8)}

    _cells(spark, late).coalesce(1).write.mode("append").parquet(paths["landing"])
    bs.run_to_end(bs.start_ledger_stream(spark, paths["landing"], "volume", paths["ledger"], paths["reports"],
                                         paths["checkpoint"]))
    final = {(r[0], str(r[1])): (r[2], r[3]) for r in LedgerStore(spark, paths["ledger"], "volume").read().collect()}
    assert final == {(42, "2023-01-01"): (99.0, 3), (42, "2023-02-01"): (0.0, 7), (43, "2023-01-01"): (5.0, 8)}

    reports = spark.read.parquet(paths["reports"]).collect()
    assert [(r["row_id"], r["raw_value"]) for r in reports] == [(7, "abc")]


def test_zone_totals_follow_winners_and_replays(spark, scratch):
    # Made-up ledgers: subscription 1 is in zone 5, 2 has no zone, 3 is not linked.
    owners = spark.createDataFrame([(1, 5), (2, None)], "subscription_id long, zone long")
    store, totals = LedgerStore(spark, f"{scratch}/ledger", "volume"), bs.ZoneTotals(spark, f"{scratch}/totals", owners)
    summary = spark.createDataFrame([(5, 1000.0, 0.0), (6, 0.0, 0.0)], "zone long, population double, non_user_pct double")
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)

    def batch(batch_id, *rows):
        ledger = spark.createDataFrame([(s, p, v, r, "s.csv") for s, p, v, r in rows], "subscription_id long, period date, volume double, row_id long, source_file string")
        totals(store, store.append(ledger, f"batch-{batch_id}"), batch_id)
        return {(r.zone, r.period): r.billed for r in totals.read(summary).collect()}

    assert batch(0, (1, january, 10.0, 7), (2, january, 3.0, 7)) == {(5, january): 10.0, (6, january): 0.0}
    late = ((1, january, 4.0, 3), (3, february, 9.0, 3))
    expected = {(5, january): 4.0, (6, january): 0.0, (5, february): 0.0, (6, february): 0.0}
    assert batch(1, *late) == expected
    assert batch(1, *late) == expected  # replayed after a failure
    assert batch(2, (1, january, 99.0, 8)) == expected  # a later row changes nothing


def test_zone_totals_read_only_the_months_of_a_batch(spark, scratch):
    owners = spark.createDataFrame([(1, 5)], "subscription_id long, zone long")
    store, totals = LedgerStore(spark, f"{scratch}/ledger", "volume"), bs.ZoneTotals(spark, f"{scratch}/totals", owners)
    summary = spark.createDataFrame([(5, 1000.0, 0.0)], "zone long, population double, non_user_pct double")
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    for batch_id, (period, amount, row) in enumerate(((january, 10.0, 7), (february, 3.0, 7), (february, 4.0, 2))):
        ledger = spark.createDataFrame([(1, period, amount, row, "s.csv")], "subscription_id long, period date, volume double, row_id long, source_file string")
        totals(store, store.append(ledger, f"batch-{batch_id}"), batch_id)
        for path in glob.glob(f"{scratch}/ledger/rows/*/period=2023-01-01/*.parquet"):
            with open(path, "w") as file:
                file.write("made up for the test: nobody can read this month any more")
    assert {r.period: r.billed for r in totals.read(summary).collect()} == {january: 10.0, february: 4.0}


def test_winners_keep_their_sheet_without_a_sort_of_the_cells(spark):
    # Made-up cells, one of a sheet without a name.
    rows = [(2, "b.csv", "42", "Jan-23", "10", T), (1, "a.csv", "42", "01/23", "7", T), (5, None, "43", "Jan-23", "3", T), (6, "a.csv", "43", "Jan-23", "4", T)]
    raw = spark.createDataFrame(rows, SCHEMA)
    found = ledger.build_ledger(raw, headers=raw.select("source_file", "period_label").distinct())
    january = dt.date(2023, 1, 1)
    assert sorted(map(tuple, found.collect())) == [(42, january, 7.0, 1, "a.csv"), (43, january, 3.0, 5, None)]
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
