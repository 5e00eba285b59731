"""Approximate nearest neighbours by cosine, through multiprobe p-stable hashing.

Vectors of length one are projected on a few Gaussian directions per table and cut into
cells of a fixed width.  A query visits the cells of each table in order of the estimated
probability that a near neighbour lies there, until that adds up to ``success`` and the
cells hold enough vectors.  How far its neighbours lie is measured for each query against a
sample, which gives no less than the true distance: groups of near copies don't narrow the
search for other vectors.  Each visited cell ranks its vectors by their exact cosine, and
the best of all tables are merged.

Cells are bounded in number, and a cell with many vectors is split into parts that the
queries visit one by one, so no task depends on how many vectors are alike.  Only each
part's best few come out, never all pairs.

Defined results: vectors that are null, empty, zero or hold null or non-finite components
take no part, nor do those of another length than most.  A query is never its own
neighbour.  Equal scores are ordered by id.  Where fewer than ``k`` others exist, all are
returned; without any usable vector the result is empty.  Ids are taken to be distinct.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Cells further out than this along one direction count as the outermost.
REACH = 4
PART_VECTORS = 20_000
SAMPLE = 2_000


@dataclass(frozen=True)
class Hashing:
    """Directions and offsets of each table, the cell width, and a sample to measure how far neighbours lie."""

    directions: np.ndarray  # table, component, direction
    offsets: np.ndarray
    width: float
    sample: np.ndarray
    k: int

    @classmethod
    def fit(cls, sample: np.ndarray, tables: int, directions: int, width: float, k: int) -> Hashing:
        """Draw the tables (fixed seed)."""
        rng = np.random.default_rng(11)
        return cls(rng.normal(size=(tables, sample.shape[1], directions)), rng.uniform(0, width, (tables, directions)), width, sample, k)

    def distances(self, unit: np.ndarray) -> np.ndarray:
        """How far each query's ``k``-th neighbour in the sample lies; one place more, as the query may be in it."""
        at = min(self.k, len(self.sample) - 1)
        near = np.partition(-(unit @ self.sample.T), at, axis=1)[:, at]
        return np.maximum(0.05, np.sqrt(np.maximum(0.0, 2 + 2 * near)))

    def places(self, unit: np.ndarray, table: int) -> np.ndarray:
        return (unit @ self.directions[table] + self.offsets[table]) / self.width

    def cells(self, unit: np.ndarray, table: int) -> np.ndarray:
        """The cell of each vector, as one number."""
        steps = np.clip(np.floor(self.places(unit, table)), -REACH, REACH - 1).astype(np.int64) + REACH
        return steps @ (2 * REACH) ** np.arange(steps.shape[1])

    def visits(self, unit: np.ndarray, table: int, sizes: dict[int, int], success: float, least: int) -> Iterator[list[int]]:
        """For each query, the filled cells to visit, likeliest first."""
        filled = np.array(sorted(sizes))
        counts = np.array([sizes[c] for c in filled])
        steps = filled[:, None] // (2 * REACH) ** np.arange(self.directions.shape[2]) % (2 * REACH)
        edges = np.arange(-REACH, REACH + 1, dtype=float)
        edges[0], edges[-1] = -np.inf, np.inf
        normal = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))
        for place, distance in zip(self.places(unit, table), self.distances(unit), strict=True):
            below = normal((edges[None, :] - place[:, None]) * self.width / distance)
            chance = np.prod([np.diff(b)[s] for b, s in zip(below, steps.T, strict=True)], axis=0)
            order = np.lexsort((filled, -chance))
            # What lies in empty cells can't be found, so success is counted over the filled ones.
            reached = np.cumsum(chance[order]) / max(chance.sum(), 1e-300)
            enough = max(np.searchsorted(reached, success), np.searchsorted(np.cumsum(counts[order]), least)) + 1
            yield filled[order[:enough]].tolist()


def usable(vector: Column, size: int) -> Column:
    """Whether a vector can be compared: of the right length, finite throughout and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce((F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows in double precision, as they are and scaled to length one."""
    rows = np.array([np.asarray(v, float) for v in vectors]).reshape(len(vectors), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True) if len(rows) else rows
    return rows, scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of ``a`` with each row of ``b``."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum(axis=1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 2, directions: int = 4, width: float = 1.5, success: float = 0.9,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for each query row: query_id, rank, the neighbour's id and score."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks"))
    size = rows.where("vector is not null").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = size["n"] if size else 0
    rows = rows.where("id is not null").where(usable(F.col("vector"), size))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_column}` long, score double")
    hashing = Hashing.fit(unit_rows(sample["vector"])[1].reshape(len(sample), size), tables, directions, width, k)
    kind = rows.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(batch["vector"])[1]
                for t in range(tables):
                    yield pd.DataFrame({"table": t, "cell": hashing.cells(unit, t), "id": batch["id"], "vector": batch["vector"]})

    placed = rows.mapInPandas(place, f"table int, cell long, id long, vector {kind}")
    # At most (2 * REACH) ** directions cells a table, however many vectors there are.
    sizes: list[dict[int, int]] = [{} for _ in range(tables)]
    for r in placed.groupBy("table", "cell").count().collect():
        sizes[r["table"]][r["cell"]] = r["count"]
    parts = {(t, c): -(-n // PART_VECTORS) for t, own in enumerate(sizes) for c, n in own.items()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                some = batch.iloc[low:low + 500]
                unit = unit_rows(some["vector"])[1]
                for t in range(tables):
                    out = [(t, c, part, i, v) for i, v, cells in zip(some["id"], some["vector"], hashing.visits(unit, t, sizes[t], success, k + 1), strict=True)
                           for c in cells for part in range(parts[t, c])]
                    yield pd.DataFrame(out, columns=["table", "cell", "part", "id", "vector"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = np.array([parts[key] for key in zip(batch["table"], batch["cell"], strict=True)], np.int64)
            yield batch.assign(part=batch["id"].to_numpy() % np.maximum(n, 1))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, (raw, unit) = held["id"].to_numpy(), unit_rows(held["vector"])
            for low in range(0, len(asked), 256):
                some = asked.iloc[low:low + 256]
                own_raw, own = unit_rows(some["vector"])
                for query, vector, scores in zip(some["id"], own_raw, own @ unit.T, strict=True):
                    scores[ids == query] = -np.inf
                    keep = min(k, len(scores)) - 1
                    close = np.flatnonzero((scores >= -np.partition(-scores, keep)[keep] - 1e-12) & (scores > -np.inf))
                    exact = cosine(vector, raw[close])
                    out += [(query, ids[close[j]], exact[j]) for j in np.lexsort((ids[close], -exact))[:k]]
        return pd.DataFrame(out, columns=["query_id", id_column, "score"])

    key = ["table", "cell", "part"]
    schema = f"table int, cell long, part long, id long, vector {kind}"
    found = (rows.where("asks").select("id", "vector").mapInPandas(visit, schema).groupBy(*key)
             .cogroup(placed.mapInPandas(deal, "table int, cell long, id long, vector " + kind + ", part long").groupBy(*key))
             .applyInPandas(rank, f"query_id long, `{id_column}` long, score double"))

    # A pair found through several tables has the same score in each.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (found.groupBy("query_id", id_column).agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", id_column, "score"))
