"""Compression rules, integer clustering and the Merkle manifest against brute-force versions on small and odd tables."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqueduct.llm import clustering, compression_rules, merkle

WORD = r"[^\x20\x09-\x0D]+"


def made_up_prose(rng, words):
    """Random syllables, so that a text compresses about as prose does."""
    return " ".join("".join(rng.choice("ka to ri ne su mo la vé chi en er st".split()) for _ in range(rng.randint(1, 4))) for _ in range(words))


def rule_counts(text):
    words, lines = re.findall(WORD, text), [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    counts, repeated = collections.Counter(windows), set()
    for k, window in enumerate(windows):
        if counts[window] > 1:
            repeated.update(range(k, k + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_compression_rules(spark):
    rng = random.Random(3)
    good = [made_up_prose(rng, n) for n in (25, 200, 3000, 60_000)]
    noise = "".join(chr(rng.randint(33, 126)) + " " * (rng.random() < 0.1) for _ in range(20_000))  # made up: stands for an encoded file
    word_list = " ".join(f"item{k % 7}" + "x" * (k % 5) + str(k // 4000) for k in range(1000)).split(" ")
    repeats = "\n".join(" ".join(word_list[k:k + 9]) for k in range(0, 900, 9))
    buried = good[2] + noise + good[2][:10]
    texts = [*good, noise, repeats, buried, good[1], None, "", " \n\t ", "one", "A line\nA line\na line\n\n \n" * 3, "\x00 #|\x85 x"]
    docs = spark.createDataFrame([(k, t, 7, True) for k, t in enumerate(texts)], "doc_id long, text string, n_words int, kept boolean")
    found = {r.doc_id: r for r in compression_rules.judge_texts(docs).collect()}
    for k, text in enumerate(texts):
        counts = rule_counts(text or "")
        assert tuple(found[k])[1:6] == counts
        assert found[k].base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert [found[k].kept for k in range(8)] == [True] * 4 + [False] * 3 + [True]
    assert found[4].base_failed is False and found[6].base_failed is False  # only compression tells these
    assert not any(found[k].kept for k in range(8, len(texts)))
    assert compression_rules.judge_texts(docs.limit(0)).collect() == []


def lloyd(vectors, k, rounds):
    """k-means in plain Python integers."""
    units = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    centroids = [units[i] for i in sorted(units, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = collections.defaultdict(list)
        for v in units.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in units.items()}, centroids


def test_clusters_are_exact(spark):
    rng = random.Random(5)
    vectors = {i: [rng.choice((-1.5, -0.01, 0.0, 0.5, 2.0)) for _ in range(4)] for i in range(300)}
    vectors |= {300 + i: [0.5, 0.5, 0.5, 0.5] for i in range(60)} | {400: [1e5, -1e5, 0.0, 1e6]}
    odd = [(500, None), (501, []), (502, [1.0] * 3), (503, [1.0, None, 1.0, 1.0]), (504, [math.nan] * 4), (505, [math.inf, 0.0, 0.0, 0.0]),
           (506, [1e300, 0.0, 0.0, 0.0])]
    rows = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<double>, cluster int")
    found, clusters = clustering.cluster(rows.repartition(5), k=6, rounds=3, length=4)
    expected, centroids = lloyd(vectors, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == expected
    for r in clusters.collect():
        own = [d for c, d in expected.values() if c == r.cluster]
        assert (r.centroid, r.size, r.inertia) == (centroids[r.cluster], len(own), sum(own))


def test_fewer_vectors_than_clusters(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    found, clusters = clustering.cluster(rows, k=16, length=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0, 0]
    assert clusters.count() == 3 and sum(r.size for r in clusters.collect()) == 3
    found, clusters = clustering.cluster(rows.limit(0), k=16, length=2)
    assert found.collect() == [] and clusters.collect() == []


def test_bisectors_prefer_the_smaller_number_on_ties():
    centroids = np.array([[4, 0], [0, 0], [0, 0], [2, 2]])
    winner, distance = clustering.Bisectors.between(centroids).nearest(np.array([[2, 0], [0, 0], [1, 1], [3, 1]]))
    assert winner.tolist() == [0, 1, 1, 0] and distance.tolist() == [4, 0, 2, 2]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Levels of a tree, leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 7, 9, 10, 26, 27, 28, 81, 100])
def test_closed_form_finds_every_node_of_the_log(leaves):
    tree = plain_tree([sha(str(k)) for k in range(leaves)])
    builder = merkle.Builder(merkle.levels_above(leaves))
    for digest in tree[0]:
        builder.add(digest)
    log = np.array(builder.finish(), object)
    assert len(tree) == merkle.levels_above(leaves) + 1 and len(log) == sum(map(len, tree))
    for level, nodes in enumerate(tree):
        assert log[merkle.positions(leaves, len(tree) - 1, level)].tolist() == nodes


def test_manifest_proves_every_row(spark):
    """One group is larger than a block; others hold a row or a few; ids repeat, and names clash with results."""
    rows = [(k, "hot", f"text {k}") for k in range(3**merkle.LEVELS + 400)]
    rows += [(k, f"s{k % 3}", None if k % 4 else "") for k in range(20)] + [(1, None, "x"), (1, "", "é\n"), (1, "", "é\n"), (2, "lone", "y")]
    table = spark.createDataFrame([(*r, "taken") for r in rows], "doc_id long, source string, text string, leaf string")
    received = F.when(F.col("doc_id") % 5 == 1, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = merkle.verify_rows(table.repartition(7), F.col("source"), F.col("doc_id"), [F.col("doc_id"), F.col("text")], [F.col("doc_id"), received])

    def leaf(k, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (k, text)])
    groups = collections.defaultdict(list)
    for k, source, text in rows:
        groups[source].append((k, leaf(k, text)))
    trees = {g: plain_tree([digest for _, digest in sorted(groups[g])]) for g in groups}
    top = plain_tree([trees[g][-1][0] for g in sorted(groups, key=lambda g: (g is not None, g or ""))])
    result = found.collect()
    assert sorted((r.id, r.leaf, r.subroot) for r in result) == sorted((*leaf, trees[g][-1][0]) for g in groups for leaf in groups[g])
    assert {r.root for r in result} == {top[-1][0]}
    for r in result:
        digest = r.leaf
        for step in r.steps:
            digest = sha(step.replace("*", digest))
        assert digest == r.root
    damaged = {leaf(k, t) for k, _, t in rows if k % 5 == 1 and t is not None}
    assert all(r.verified == (r.leaf not in damaged) for r in result)


def test_manifest_of_nothing(spark):
    table = spark.createDataFrame([], "doc_id long, source string")
    assert merkle.verify_rows(table, F.col("source"), F.col("doc_id"), [F.col("doc_id")], [F.col("doc_id")]).collect() == []
    one = spark.createDataFrame([(None, None)], "doc_id long, source string")
    row = merkle.verify_rows(one, F.col("source"), F.col("doc_id"), [F.col("doc_id")], [F.col("doc_id")]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == sha("-") and row.steps == [] and row.verified
