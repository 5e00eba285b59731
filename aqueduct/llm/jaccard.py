"""Similarity join on word shingles by vertical partitioning.

All shingles have one global order, rare ones first, and that order is cut into fragments.
How many shingles two documents share is counted fragment by fragment and summed per pair.
Three filters, none of which can lose a link, keep the pairs few:

- documents with equal sets are one class, joined through its smallest id;
- a linked pair shares one of the first shingles of each set in the global order;
- the sizes of two sets' fragments differ by no more than the sets themselves may.

Pairs that pass form candidate groups.  Within them the sizes of finer fragments are compared,
since few fragments hardly tell long sets apart and would chain them into one group.  The sets
of what still belongs together are then brought together once, and exact counts decide.  A shingle or group with many documents is split into parts, and pairs of
parts meet in tasks of bounded size.  What leaves a task are trees that connect the linked
documents, not all their pairs.

The order rests on counts of all shingles in a table of fixed size.  Shingles that share an
entry only make the order less sharp, never the result.

Defined results: null and empty texts have no shingles and link with nothing.  A text of
fewer words than a shingle is one shingle.  Repeated ids count as one document with one of
their texts.  An empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.components import connected
from aqueduct.llm.memory import trimmed
from aqueduct.llm.words import SPACED, hashed_words, shingle_set
from aqueduct.plans import storage

ORDER_BITS, SLICES = 21, 32
FRAGMENT_BITS, FINE_BITS = 6, 10
PART_DOCUMENTS, PART_SHINGLES = 1000, 400_000
MARKS = 1 << 22


def sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, sorted."""
    for low in range(0, len(texts), 500):
        hashes, begins = hashed_words(texts[low:low + 500], SPACED)
        for first, end in zip(begins, begins[1:], strict=False):
            yield shingle_set(hashes[first:end], words)


def order_table(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur, by their lowest bits; summed in slices, and of the same size for any input."""
    size = 1 << ORDER_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.uint32)
        for batch in batches:
            held = []
            for k, s in enumerate(sets(batch["text"].tolist(), words)):
                held.append(s)
                if k % 500 == 499:
                    total += np.bincount((np.concatenate(held) & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint32)
                    held = []
            if held:
                total += np.bincount((np.concatenate(held) & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint32)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [np.minimum(c, 65535).astype("<u2").tobytes() for c in np.split(total, SLICES)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"], strict=True):
                held[k] = held.get(k, 0) + np.frombuffer(counts, "<u2").astype(np.uint64)
        yield pd.DataFrame({"slice": list(held), "counts": [c.tobytes() for c in held.values()]})

    kind = "slice int, counts binary"
    slices = docs.mapInPandas(trimmed(count), kind).repartition("slice").mapInPandas(add, kind).toPandas()
    out = np.zeros((SLICES, size // SLICES), np.uint64)
    for k, counts in zip(slices["slice"], slices["counts"], strict=True):
        out[k] = np.frombuffer(counts, np.uint64)
    return np.minimum(out.reshape(-1), 0xFFFFFFFF).astype(np.uint32)


def split_pairs(df: DataFrame, parts: Column, by: str) -> DataFrame:
    """Deal rows to ``parts`` parts and repeat each for all pairs of parts it belongs to: own, low, high."""
    rows = df.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64(by), "parts").cast("int"))
    return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "parts"))


def roots(linked: np.ndarray) -> np.ndarray:
    """Index of the smallest member of each row's component, for a symmetric matrix of links."""
    label = np.arange(len(linked))
    pending = np.ones(len(linked), bool)
    for start in range(len(linked)):
        if pending[start]:
            reached = front = np.arange(len(linked)) == start
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            label[reached], pending[reached] = start, False
    return label


def fragment_sizes(shingles: np.ndarray, bits: int) -> bytes:
    """How many shingles fall into each of ``2 ** bits`` fragments, 255 at most."""
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def possible(n: np.ndarray, sizes: np.ndarray, a: int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """Whether pairs of sets may still be similar enough, going by the sizes of their fragments."""
    apart = np.abs(sizes[a].astype(np.int16) - sizes[b]).sum(axis=-1)
    return apart * (100 + percent) <= (100 - percent) * (n[a] + n[b])


def candidate_edges(buckets: DataFrame, percent: int) -> DataFrame:
    """Trees over the possible pairs of each bucket (arrays ids, n, sizes, own and the pair of parts)."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = []
            for r in batch.itertuples():
                ids, n = np.asarray([m["id"] for m in r.members]), np.asarray([m["n"] for m in r.members])
                sizes = np.frombuffer(b"".join(m["sizes"] for m in r.members), np.uint8).reshape(len(ids), -1)
                if len(ids) == 2:
                    if possible(n, sizes, 0, 1, percent):
                        pairs.append((ids[0], ids[1]))
                    continue
                linked = np.zeros((len(n), len(n)), bool)
                for k in range(len(n)):
                    near = percent * np.maximum(n[k], n[k + 1:]) <= 100 * np.minimum(n[k], n[k + 1:])
                    later = k + 1 + np.flatnonzero(near)
                    linked[k, later] = linked[later, k] = possible(n, sizes, k, later, percent)
                top = roots(linked)
                pairs += [(ids[k], ids[t]) for k, t in enumerate(top) if k != t]
            yield pd.DataFrame(dict.fromkeys(pairs), columns=["a", "b"], dtype=np.int64) if not pairs else pd.DataFrame(list(dict.fromkeys(pairs)), columns=["a", "b"])

    return buckets.mapInPandas(trimmed(find), "a long, b long")


def with_roots(found: DataFrame) -> DataFrame:
    """Every id of a component, its smallest one included, beside that smallest id."""
    return found.select(F.col("node").alias("id"), F.col("component").alias("group")).unionByName(
        found.select(F.col("component").alias("id"), F.col("component").alias("group")).distinct())


def shared_counts(members: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share: counted in one fragment of the order after the other and summed."""
    sizes = [len(m) for m in members]
    rows = np.repeat(np.arange(len(members)), sizes)
    values, column, count = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    rows, column = rows[keep], common[column[keep]]
    total = np.zeros((len(members), len(members)), np.float32)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        first, end = np.searchsorted(column, [low, low + 2048])
        fragment = np.zeros((len(members), 2048), np.float32)
        fragment[rows[first:end], column[first:end] - low] = 1
        total += fragment @ fragment.T
    return total.astype(np.int64)


def exact_edges(groups: DataFrame, percent: int) -> DataFrame:
    """Trees over the linked pairs of each pair of parts, and each document's number of links there."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                members = sorted(r.members, key=lambda m: m["id"])
                ids, own, copies = (np.asarray([m[k] for m in members]) for k in ("id", "own", "copies"))
                found = [np.frombuffer(m["shingles"], np.uint64) for m in members]
                n, shared = np.asarray([len(f) for f in found]), shared_counts(found)
                linked = 100 * shared >= percent * (n[:, None] + n - shared)
                if r.low != r.high:  # pairs within a part are another task's
                    linked &= own[:, None] != own
                np.fill_diagonal(linked, False)
                yield pd.DataFrame({"a": ids, "b": ids[roots(linked)], "links": linked @ copies})

    return groups.mapInPandas(trimmed(find), "a long, b long, links long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose sets share ``percent`` of their union.

    Returns a row per id: the id, ``n_shingles``, ``component_id`` (smallest id reachable by links) and
    ``n_links`` (documents linked with it directly).  Ids must be integers.
    """
    spark = docs.sparkSession
    folder = storage.run_folder(spark, "similar-documents")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    order = spark.sparkContext.broadcast(order_table(texts, words))  # 2 ** ORDER_BITS numbers

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = order.value
        for whole in batches:
            for low in range(0, len(whole), 500):
                batch, rows = whole.iloc[low:low + 500], []
                for s in sets(batch["text"].tolist(), words):
                    n = len(s)
                    first = n - (n * percent + 99) // 100 + 1 if n else 0
                    rank = np.lexsort((s, counts[(s & np.uint64(len(counts) - 1)).astype(np.int64)]))[:first]
                    rows.append((n, str(n) + "-" + s.sum(dtype=np.uint64).tobytes().hex() + np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=np.uint64(0)).tobytes().hex(), s[rank].view(np.int64), fragment_sizes(s, FRAGMENT_BITS), fragment_sizes(s, FINE_BITS)))
                yield pd.DataFrame({"id": batch["id"].to_numpy(), **dict(zip(("n", "print", "first", "sizes", "fine"), zip(*rows, strict=True), strict=True))})

    described = spark.read.parquet(storage.write_table(
        texts.mapInPandas(trimmed(describe), "id long, n long, print string, first array<long>, sizes binary, fine binary"), f"{folder}/described"))
    # One document stands for all with the same set; copies meet only as counts and a smallest id.
    classes = described.where("n > 0").groupBy("print").agg(F.min("id").alias("class"), F.countDistinct("id").alias("copies"))
    classes = spark.read.parquet(storage.write_table(classes, f"{folder}/classes"))
    alone = described.join(classes.select(F.col("class").alias("id"), "print", "copies"), ["id", "print"]).dropDuplicates(["id"])

    firsts = alone.select("id", F.explode("first").alias("shingle"))
    shared = firsts.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    met = split_pairs(firsts.join(shared, "shingle"), F.ceil(F.col("held") / PART_DOCUMENTS), "id")
    buckets = (met.join(alone.select("id", "n", "sizes"), "id").groupBy("shingle", "low", "high")
               .agg(F.collect_list(F.struct("id", "n", "sizes")).alias("members")).where(F.size("members") > 1))
    rough = with_roots(connected(candidate_edges(buckets, percent)))
    held = rough.groupBy("group").agg(F.count("*").alias("held"))
    finer = (split_pairs(rough.join(alone.select("id", "n", "fine"), "id").join(held, "group"), F.ceil(F.col("held") / PART_DOCUMENTS), "id")
             .groupBy("group", "low", "high").agg(F.collect_list(F.struct("id", "n", F.col("fine").alias("sizes"))).alias("members")).where(F.size("members") > 1))
    groups = with_roots(connected(candidate_edges(finer, percent)))

    # Sets are made again only for documents whose mark is set; the join below settles the rest.
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).cast("int")
    marked = np.zeros(MARKS, bool)
    marked[groups.select(mark.alias("mark")).distinct().toPandas()["mark"].to_numpy(np.int64)] = True
    marks = spark.sparkContext.broadcast(np.packbits(marked))  # MARKS bits

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chosen = np.unpackbits(marks.value).astype(bool)
        for whole in batches:
            batch = whole[chosen[whole["mark"].to_numpy(np.int64)]]
            yield pd.DataFrame({"id": batch["id"], "shingles": [s.tobytes() for s in sets(batch["text"].tolist(), words)]})

    # Each document's place is settled on small rows first, so that its shingles move only twice.
    sizes = alone.select("id", "n").join(groups, "id").groupBy("group").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    places = groups.join(alone.select("id", "copies"), "id").join(sizes, "group").select(
        "id", "group", "copies", F.ceil(F.greatest(F.col("total") / PART_SHINGLES, F.col("held") / PART_DOCUMENTS)).alias("among"))
    members = texts.withColumn("mark", mark).mapInPandas(trimmed(again), "id long, shingles binary").dropDuplicates(["id"]).join(places, "id")
    blocks = (split_pairs(members, F.col("among"), "id").groupBy("group", "low", "high")
              .agg(F.collect_list(F.struct("id", "own", "copies", "shingles")).alias("members")).where(F.size("members") > 1))
    edges = spark.read.parquet(storage.write_table(exact_edges(blocks, percent), f"{folder}/edges"))
    found = connected(edges.select("a", "b"))
    links = edges.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = (classes.join(found.withColumnRenamed("node", "class"), "class", "left").join(links, "class", "left")
              .select("print", F.coalesce("component", "class").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return described.select("id", "n", "print").join(joined, "print", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
