"""A ledger that is kept current by appending: merges, backfills and compaction.

A ledger holds one row per (subscription, month); the cell from the earliest sheet row wins.
As "smallest ``row_id`` wins" doesn't depend on order or repeats, updates are only appended,
and reading picks the winners.  No month is rewritten when cells for it arrive late, and no
file that readers may use is ever changed or removed.

The ledger's folder holds one numbered folder per write:

* ``rows``: winners of one delivery, added to what is there;
* ``months``: a backfill, which replaces all earlier rows of its range of months;
* ``base``: a compaction, which replaces everything before it.

A folder counts from the moment Spark marks it complete, so a crash leaves the ledger as it was
before that write.  A write may carry a name; repeating a completed one changes nothing, which
makes replayed deliveries safe.  ``superseded`` lists the folders that no reader needs any more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators import ledger as cells
from aqueduct.plans.ingest import ledger_columns, read_ledger, write_ledger
from aqueduct.plans.storage import materialize, write_table


@dataclass(frozen=True, order=True)
class Write:
    """One numbered folder: what it does, its name or range of months, and whether it is complete."""

    number: int
    kind: str
    name: str
    complete: bool
    path: str


class LedgerStore:
    """One measure's ledger under ``path``."""

    def __init__(self, spark: SparkSession, path: str, measure: str, compact_after: int = 50):
        self.spark, self.path, self.measure, self.compact_after = spark, path.rstrip("/"), measure, compact_after

    def writes(self, part: str = "rows") -> list[Write]:
        """All folders in order of number; ``part`` is ``rows`` or ``headers``."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{part}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            number, kind, name = status.getPath().getName().split("~")
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append(Write(int(number), kind, name, done, status.getPath().toString()))
        return sorted(found)

    def _needed(self, before: int | None = None) -> list[Write]:
        done = [w for w in self.writes() if w.complete and (before is None or w.number < before)]
        bases = [k for k, w in enumerate(done) if w.kind == "base"]
        return done[bases[-1]:] if bases else done

    def _new(self, part: str, kind: str, name: str) -> tuple[int, str]:
        number = max((w.number for w in self.writes(part)), default=0) + 1
        return number, f"{self.path}/{part}/{number:010d}~{kind}~{name}"

    def superseded(self) -> list[str]:
        """Folders that no later read needs: those before the newest compaction, and writes that never completed."""
        needed = set(self._needed())
        return [w.path for w in self.writes() if w not in needed]

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all writes, or of those before write ``before``; a key has one for each write that gave it."""
        found = None
        for write in self._needed(before):
            if write.kind == "months" and found is not None:
                start, end = write.name.split("_")
                found = found.where(~F.col("period").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            rows = read_ledger(self.spark, write.path, self.measure).withColumnRenamed(self.measure, "amount")
            found = rows if found is None else found.unionByName(rows)
        if found is None:
            return self.spark.createDataFrame([], "subscription_id long, period date, amount double, row_id long, source_file string")
        return found

    def read(self, before: int | None = None) -> DataFrame:
        """The ledger, or what it was before write ``before``."""
        return cells.as_measure(cells.pick_winners(self.rows(before)), self.measure)

    def append(self, winners: DataFrame, name: str = "") -> Write:
        """Add ledger-shaped rows, one per key.  A completed write of the same ``name`` is returned as it is."""
        for write in self.writes() if name else ():
            if write.name == name and write.complete:
                return write
        number, path = self._new("rows", "rows", name)
        write_ledger(winners, path, self.measure)
        return Write(number, "rows", name, True, path)

    def replace_months(self, fresh: DataFrame, start: str, end: str) -> None:
        """Replace the months from ``start`` to ``end`` by ``fresh``'s rows of them; a month without any becomes empty."""
        chosen = fresh.where(F.col("period").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        write_ledger(chosen, self._new("rows", "months", f"{start}_{end}")[1], self.measure)

    def compact(self) -> None:
        """Write the ledger as it reads now into a new folder, if enough writes have gathered."""
        if len(self._needed()) > self.compact_after:
            write_ledger(self.read().select(*ledger_columns(self.measure)), self._new("rows", "base", "")[1], self.measure)

    def check_headers(self, delivery: DataFrame) -> DataFrame:
        """Refuse a delivery that names a month otherwise than its sheet did before; keep its headers for later ones.

        Returns the delivery's distinct ``source_file, period_label``.

        Raises :class:`~aqueduct.operators.ledger.PeriodLabelConflict` as
        :func:`~aqueduct.operators.ledger.check_period_labels` does.
        """
        known = [w.path for w in self.writes("headers") if w.complete]
        delivered = headers = materialize(delivery.select("source_file", "period_label").distinct())  # so the cells are read once
        if known:
            seen = self.spark.read.schema("source_file string, period_label string").parquet(*known)
            headers = headers.join(seen, ["source_file", "period_label"], "left_anti")
            if not headers.take(1):
                return delivered
            cells.check_period_labels(headers.unionByName(seen))
        else:
            cells.check_period_labels(headers)
        write_table(headers, self._new("headers", "rows", "")[1])
        return delivered


def merge_delivery(store: LedgerStore, delivery: DataFrame, name: str = "") -> DataFrame:
    """Parse a delivery of raw cells and add its winners to the ledger.

    Returns the delivery's non-numeric amount cells, which the caller reports.
    """
    headers = store.check_headers(delivery)
    parsed = cells.parsed_cells(delivery, headers)
    store.append(cells.as_measure(cells.build_ledger(delivery, parsed, headers), store.measure), name)
    store.compact()
    return cells.non_numeric_amounts(delivery, parsed)


def backfill_months(store: LedgerStore, raw: DataFrame, start: str, end: str) -> None:
    """Re-ingest every raw cell whose month lies in ``[start, end]`` and replace those months.

    Running it again with the same inputs leaves the ledger as it is.
    """
    cells.check_period_labels(raw)
    store.replace_months(cells.as_measure(cells.build_ledger(raw), store.measure), start, end)
    store.compact()
