"""k-means over integer vectors, exact to the last unit whatever the partitioning.

Each component becomes ``floor(scale * x)``, so distances and means are whole numbers.  A
vector finds its nearest centroid by a tournament: every pair of centroids has an integer
normal and threshold, and the sign of one dot product tells which of the two is nearer.  The
winner so far meets each later centroid once, so ``k - 1`` sign tests leave one, and only its
distance is worked out.  A zero means a tie, which the smaller number wins.

Spark sums each partition's vectors per cluster before anything is shuffled; the driver sees
``k`` centroids a round and nothing else.

Defined results: vectors that are null, of another length, or hold null or non-finite
components take no part; nor do those with a scaled component beyond 2^27, whose distances
could pass 64 bits.  With fewer vectors than ``k``, each starts a cluster.  Repeated rows count
as often as they occur.  A null id can start a cluster only if too few others exist.  An empty
table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27
ROWS = 4096


@dataclass(frozen=True)
class Bisectors:
    """Centroids, and for each pair a < b the plane between them: b is nearer where normal · x > threshold."""

    centroids: np.ndarray
    normals: np.ndarray  # a, b, component
    thresholds: np.ndarray  # a, b

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids**2).sum(axis=1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def whole_numbers(column: pa.Array, length: int, scale: int) -> np.ndarray:
    """The vectors of an Arrow list column, scaled and floored."""
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(scale * values).reshape(-1, length).astype(np.int64)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1,
            id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Cluster all vectors; returns (id, cluster, distance) per vector and a row per cluster.

    The first centroids are the vectors whose ids have the smallest SHA-256 under ``seed``.
    Each round assigns every vector and moves the centroids to their floored means; a last
    assignment follows.  The clusters' table holds ``cluster, size, inertia, centroid``.
    """
    small = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= LARGEST / scale))  # NaN exceeds all
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where((F.size("vector") == length) & small)
    kind = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                yield part.column("id"), whole_numbers(part.column("vector"), length, scale)

    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(k)
    centroids = whole_numbers(pa.array([r.vector for r in first.collect()], pa.list_(pa.float64())), length, scale)

    for _ in range(rounds if len(centroids) else 0):
        bisectors = Bisectors.between(centroids.copy())

        def sums(batches: Iterator[pa.RecordBatch], bisectors: Bisectors = bisectors) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, length + 1), np.int64)  # the last column counts vectors
            for _, units in whole(batches):
                winner, _ = bisectors.nearest(units)
                for c in np.unique(winner):
                    total[c] += [*units[winner == c].sum(axis=0), (winner == c).sum()]
            yield pa.RecordBatch.from_pydict({"cluster": np.arange(k), "total": list(total)})

        summed = (rows.mapInArrow(sums, "cluster long, total array<long>").select("cluster", F.posexplode("total"))
                  .groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total")))
        totals = {(r.cluster, r.pos): int(r.total) for r in summed.collect()}
        for c in range(len(centroids)):
            if totals[c, length]:
                centroids[c] = [totals[c, j] // totals[c, length] for j in range(length)]

    bisectors = Bisectors.between(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, units in whole(batches):
            winner, distance = bisectors.nearest(units)
            yield pa.RecordBatch.from_pydict({"id": ids, "cluster": winner.astype(np.int32), "distance": distance})

    assigned = rows.mapInArrow(assign, f"id {kind}, cluster int, distance long").withColumnRenamed("id", id_column)
    measured = {r[0]: r for r in assigned.groupBy("cluster").agg(F.count("*"), F.sum("distance")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, *(measured[c][1:] if c in measured else (0, 0)), v.tolist()) for c, v in enumerate(centroids)],
        "cluster int, size long, inertia long, centroid array<long>")
    return assigned, clusters
