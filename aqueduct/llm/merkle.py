"""Merkle manifest: one digest vouches for a dataset, and a short proof for each of its rows.

Every row is a leaf.  The leaves of each group (a source, say) form a tree in order of their
key: while several nodes remain, every three consecutive ones become the SHA-256 of their
digests, written one after another; the last run may hold fewer.  The groups' roots, in order
of group, form the top tree in the same way.

The log is written by aligned builders.  Each takes ``3 ** LEVELS`` consecutive leaves, which
are a whole subtree, and appends each node as soon as its children are done, so a subtree lies
in postorder without gaps.  The builders' last nodes are the leaves of the next pass, until one
node is left per group.  Where a node lies follows from the sizes of the subtrees before it
(``positions``), so proofs read siblings from a block without searching.

No task holds more than one block, however many rows a group has, and groups are never sorted
in one task: rows are ordered by ranges over the whole table, and counts per range give each
row its place.  Blocks are Parquet tables in the shared folder, so a lost executor repeats its
tasks only.

Defined results: a null field is written ``-``, any other as its UTF-8 length, a colon and its
text, so no two rows share a leaf unless all fields agree.  Null groups and keys come first.
Rows with equal keys are ordered by leaf; repeated rows are leaves of their own.  A lone leaf is
its tree's root and needs no proof.  An empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.plans import storage

ARITY = 3
LEVELS = 8
#: Stands for the digest from below in the text that a proof step hashes.
HOLE = "*"

def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row's fields."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def widths(leaves: int, levels: int) -> list[int]:
    """Number of nodes at each level, leaves first."""
    return [-(-leaves // ARITY**level) for level in range(levels + 1)]


def positions(leaves: int, levels: int, level: int) -> np.ndarray:
    """Where all nodes of ``level`` lie in the log of a tree, in order.

    Before a node come the subtrees to its left and, from its own subtree, all lower nodes.
    """
    index = np.arange(widths(leaves, levels)[level])
    end = np.minimum((index + 1) * ARITY**level, leaves)
    below = sum((-(-end // ARITY**k) for k in range(level)), np.zeros_like(index))
    return below + sum((index // ARITY ** (k - level) for k in range(level, levels + 1)), np.zeros_like(index))


class Builder:
    """Appends the nodes of one block to its log as they are completed."""

    def __init__(self, levels: int):
        self.log: list[str] = []
        self.open: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(self, digest: str, level: int = 0) -> None:
        self.log.append(digest)
        run = self.open[level]
        run.append(digest)
        if len(run) == ARITY and level + 1 < len(self.open):
            self.close(level)

    def close(self, level: int) -> None:
        text = "".join(self.open[level])
        self.open[level] = []
        self.add(sha256(text.encode()).hexdigest(), level + 1)

    def finish(self) -> list[str]:
        for level in range(len(self.open) - 1):
            if self.open[level]:
                self.close(level)
        return self.log


def levels_above(leaves: int) -> int:
    """Levels above the leaves of each block of a tree of ``leaves`` leaves."""
    levels = 0
    while levels < LEVELS and ARITY**levels < leaves:
        levels += 1
    return levels


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of rows that arrive in order of tree and place."""
    now, builder, ids, received = None, None, [], []

    def block() -> pd.DataFrame:
        return pd.DataFrame({"tree": now[:1], "block": now[1:], "levels": len(builder.open) - 1, "log": [builder.finish()],
                             "ids": [ids], "received": [received]})

    for batch in batches:
        for tree, place, leaves, digest, key, copy in batch.itertuples(index=False, name=None):
            at = [tree, place // ARITY**LEVELS]
            if at != now:
                if builder:
                    yield block()
                now, builder, ids, received = at, Builder(levels_above(leaves)), [], []
            builder.add(digest)
            ids.append(key)
            received.append(copy)
    if builder:
        yield block()


def _placed(rows: DataFrame) -> DataFrame:
    """Number the rows of each tree in order of id and digest (``place``), and count them (``leaves``)."""
    spark, order = rows.sparkSession, ("tree", "id", "digest")
    path = storage.write_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                               storage.run_folder(spark, "merkle-order"))
    rows = spark.read.parquet(path).withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    ranges = rows.groupBy("tree", "range").agg(F.min("at").alias("from"), F.count("*").alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("leaves"), (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("from")).alias("shift"))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift"))


def _write_blocks(leaves: DataFrame) -> DataFrame:
    """Build the blocks of all trees and keep them in the shared folder."""
    spark, kind = leaves.sparkSession, leaves.schema["id"].dataType.simpleString()
    blocks = (leaves.select("tree", "place", "leaves", "digest", "id", "received")
              .repartition("tree", F.floor(F.col("place") / ARITY**LEVELS)).sortWithinPartitions("tree", "place")
              .mapInPandas(_build, f"tree string, block long, levels int, log array<string>, ids array<{kind}>, received array<string>"))
    return spark.read.parquet(storage.write_table(blocks, storage.run_folder(spark, "merkle-log")))


def _log(rows: DataFrame) -> list[DataFrame]:
    """All passes of blocks over rows of tree, id, digest and received; the last has one block per tree."""
    passes = [_write_blocks(_placed(rows))]
    while passes[-1].where("block > 0").take(1):
        passes.append(_write_blocks(passes[-1].select(
            "tree", F.col("block").alias("place"), F.count("*").over(Window.partitionBy("tree")).alias("leaves"),
            F.element_at("log", -1).alias("digest"), F.lit(0).alias("id"), F.lit("").alias("received"))))
    return passes


def steps_of(log: np.ndarray, leaves: int, levels: int) -> list[tuple[str, ...]]:
    """For each leaf of a block, the texts its proof hashes, from below: each a run with a hole for the digest so far."""
    found = []
    for level in range(levels):
        nodes = log[positions(leaves, levels, level)].tolist()
        texts = np.empty(len(nodes), object)
        for k in range(len(nodes)):
            first = k - k % ARITY
            texts[k] = "".join([*nodes[first:k], HOLE, *nodes[k + 1:first + ARITY]])
        found.append(texts[np.arange(leaves) // ARITY**level])
    return list(zip(*found, strict=True)) if found else [()] * leaves


def _prove(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """A row per leaf with all its steps; ``above`` gives the steps that follow each tree's root."""
    def proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                log, leaves = np.array(b.log, object), len(b.ids)
                yield pd.DataFrame({
                    "tree": b.tree, "block": b.block * ARITY**LEVELS + np.arange(leaves), "subroot": b.subroot, "id": b.ids, "received": b.received,
                    "leaf": log[positions(leaves, b.levels, 0)], "above": [[*own, *b.above] for own in steps_of(log, leaves, b.levels)]})

    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        kind = blocks.schema["ids"].dataType.elementType.simpleString()
        above = blocks.join(above.select("tree", "block", "subroot", "above"), ["tree", "block"]).mapInPandas(
            proofs, f"tree string, block long, subroot string, id {kind}, received string, leaf string, above array<string>")
    return above


def siblings(steps: Column) -> Column:
    """All digests of a proof, one after another."""
    return F.replace(F.array_join(steps, ""), F.lit(HOLE), F.lit(""))


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(steps, digest, lambda below, step: F.sha2(F.replace(step, F.lit(HOLE), below), 256))


def verify_rows(rows: DataFrame, group: Column, key: Column, fields: Sequence[Column], received: Sequence[Column]) -> DataFrame:
    """Build the manifest over ``fields`` and try each row's proof on its ``received`` fields.

    Returns per row: id (the key), leaf, subroot (of its group), root, steps, folded_root (what
    the received fields lead to) and verified (whether that is the root).
    """
    spark = rows.sparkSession
    # A mark before each name sets null and empty groups apart and keeps null first.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree"), key.alias("id"),
                         leaf(fields).alias("digest"), leaf(received).alias("received"))
    leaves = spark.read.parquet(storage.write_table(leaves, storage.run_folder(spark, "merkle-leaves")))  # texts are hashed once
    groups = _log(leaves)
    subroots = groups[-1].select("tree", F.element_at("log", -1).alias("digest"))
    top = _log(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.lit("").alias("received")))
    ends = top[-1].select("tree", F.element_at("log", -1).alias("subroot"), F.array().cast("array<string>").alias("above"))
    above = _prove(top, ends).select(F.col("id").alias("tree"), F.col("leaf").alias("subroot"), "above")
    root = top[-1].select(F.element_at("log", -1).alias("root")).first()
    found = _prove(groups, above)
    folded = fold(F.col("received"), F.col("steps"))
    return (found.withColumnRenamed("above", "steps").withColumn("root", F.lit(root and root[0]))
            .select("id", "leaf", "subroot", "root", "steps", folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")))
