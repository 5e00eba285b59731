"""Log-probability of texts under a log-bilinear neural model of word classes.

Words are counted over all training texts.  Frequent words form classes of their own, other
known ones share classes by frequency, and the rest form one class; within a class, words
share its probability by their counts plus one, with room for an unseen word.  A neural model
predicts the class of each word from the two before it: each context word's vector is
mapped by its position's matrix, and the sum is compared with the vectors of all classes.

It is trained by noise-contrastive estimation in numpy.  Each task starts from the unigram
model and learns from all of its texts; the weights are then averaged by the number of
words seen.

As the context words' parts add up, all normalising sums come from one product of two
matrices, and every token's exact log-probability is read off tables.

Defined results: a null or empty text is its end token alone.  Without training texts all
words are unseen ones.  Repeated rows are scored each on their own.  Other columns than
the id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.words import SPACED, hashed_words
from aqueduct.plans import storage

END = np.uint64(0x1234567)
CLASSES, SHARED_CLASSES, WIDTH = 1024, 24, 24
HEAD_WORDS = 200_000
NOISE, BATCH = 64, 4096


def tokens(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end token, and where each text begins (one more entry than texts)."""
    hashes, begins = hashed_words(texts, SPACED)
    return np.insert(hashes, begins[1:], END), begins + np.arange(len(begins))


@dataclass
class Vocabulary:
    """Frequent words by hash, their counts and classes; class 0 has all others. ``mass`` is each class's counts plus one per word."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    mass: np.ndarray
    total: int
    distinct: int

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> Vocabulary:
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((hashes, -counts))] = np.arange(len(counts))
        own = CLASSES - SHARED_CLASSES - 1
        band = np.minimum(SHARED_CLASSES - 1, np.log2(np.maximum(counts, 1)).astype(np.int64))
        classes = np.where(rank < own, 1 + rank, 1 + own + band)
        mass = np.bincount(classes, counts + 1.0, CLASSES)
        mass[0] = total + distinct + 1 - mass.sum()
        return cls(hashes, counts, classes.astype(np.int16), mass, total, distinct)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the frequent ones, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def classes_of(self, at: np.ndarray) -> np.ndarray:
        return np.where(at >= 0, self.classes[at], 0).astype(np.int64) if len(self.classes) else np.zeros(len(at), np.int64)


@dataclass
class LogBilinear:
    """Class vectors as context and as target, a matrix for either context place, and target biases."""

    context: np.ndarray
    maps: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def unigram(cls, mass: np.ndarray) -> LogBilinear:
        """The model to start from, which gives every class its share of words (fixed seed)."""
        rng = np.random.default_rng(5)
        bias = np.log(np.maximum(mass, 1e-9) / mass.sum())
        return cls(rng.normal(0, 0.3, (len(mass), WIDTH)), np.stack([np.eye(WIDTH)] * 2), np.zeros((len(mass), WIDTH)), bias)

    def learn(self, first: np.ndarray, second: np.ndarray, word: np.ndarray, noise: np.ndarray, rng: np.random.Generator, state: list[np.ndarray], rate: float = 0.03) -> None:
        """One step of noise-contrastive estimation; the batch shares its noise words."""
        x1, x2 = self.context[first], self.context[second]
        predicted = x1 @ self.maps[0] + x2 @ self.maps[1]
        drawn = np.searchsorted(np.cumsum(noise), rng.random(NOISE)).clip(0, len(noise) - 1)
        def gap(score: np.ndarray, of: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(score + self.bias[of] - np.log(NOISE * noise[of]), -30, 30)))
        true = 1 - gap((predicted * self.target[word]).sum(axis=1), word)
        false = -gap(predicted @ self.target[drawn].T, drawn[None, :])
        to_predicted = true[:, None] * self.target[word] + false @ self.target[drawn]
        target, bias, context = np.zeros_like(self.target), np.zeros_like(self.bias), np.zeros_like(self.context)
        np.add.at(target, word, true[:, None] * predicted)
        np.add.at(target, drawn, false.T @ predicted)
        bias += np.bincount(word, true, len(bias)) + np.bincount(drawn, false.sum(axis=0), len(bias))
        np.add.at(context, first, to_predicted @ self.maps[0].T)
        np.add.at(context, second, to_predicted @ self.maps[1].T)
        slopes = [context, np.stack([x1.T @ to_predicted, x2.T @ to_predicted]), target, bias]
        for value, slope, seen in zip((self.context, self.maps, self.target, self.bias), slopes, state, strict=True):
            seen += slope**2
            value += rate * slope / np.sqrt(seen + 1e-6)

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of a class after each first and each second context class, and the log of every pair's normalising sum."""
        one = (self.context @ self.maps[0]) @ self.target.T + self.bias
        two = (self.context @ self.maps[1]) @ self.target.T
        top1, top2 = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
        return one, two, np.log(np.exp(one - top1) @ np.exp(two - top2).T) + top1 + top2.T

    def log_probabilities(self, first: np.ndarray, second: np.ndarray, word: np.ndarray) -> np.ndarray:
        one, two, norm = self.tables
        return one[first, word] + two[second, word] - norm[first, second]


def contexts(classes: np.ndarray, begins: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the word two before and the one before; end tokens stand before a text."""
    before = np.concatenate([[end, end], classes])[:-2]
    last = np.concatenate([[end], classes])[:-1]
    before[begins[:-1]] = end
    second = begins[:-1][np.diff(begins) > 1] + 1
    before[second] = end
    last[begins[:-1]] = end
    return before, last


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: hash, n. Summed within each batch before the shuffle."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, n = np.unique(tokens(batch["text"].tolist())[0], return_counts=True)
            yield pd.DataFrame({"hash": found.view(np.int64), "n": n})

    return texts.mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Learn in every task from all of its own texts and average the weights."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)  # HEAD_WORDS entries at most

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = known.value
        model, noise = LogBilinear.unigram(words.mass), words.mass / words.mass.sum()
        state = [np.zeros_like(v) for v in (model.context, model.maps, model.target, model.bias)]
        end, rng, seen = int(words.classes_of(words.find(np.array([END])))[0]), np.random.default_rng(3), 0
        for batch in batches:
            for k in range(0, len(batch), 100):
                hashes, begins = tokens(batch["text"].iloc[k:k + 100].tolist())
                classes = words.classes_of(words.find(hashes))
                before, last = contexts(classes, begins, end)
                order = rng.permutation(len(classes))
                for low in range(0, len(order), BATCH):
                    own = order[low:low + BATCH]
                    model.learn(before[own], last[own], classes[own], noise, rng, state)
                seen += len(order)
        if seen:
            yield pd.DataFrame({"part": range(4), "seen": [seen] * 4, "weights": [v.ravel() for v in (model.context, model.maps, model.target, model.bias)]})

    start = LogBilinear.unigram(vocabulary.mass)
    learned = (texts.mapInPandas(learn, "part int, seen long, weights array<double>")
               .select("part", "seen", F.posexplode("weights").alias("place", "weight")).groupBy("part", "place")
               .agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight")).toPandas().sort_values(["part", "place"]))
    if not len(learned):
        return start
    new = [learned["weight"][learned["part"] == k].to_numpy() for k in range(4)]
    return LogBilinear(*(w.reshape(v.shape) for w, v in zip(new, (start.context, start.maps, start.target, start.bias), strict=True)))


def score_texts(docs: DataFrame, for_training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows that ``for_training`` marks and score all.

    Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 under the
    add-one unigram model) and ``score`` (log10 under the neural model).
    """
    spark = docs.sparkSession
    folder = storage.run_folder(spark, "language-model")
    training = docs.where(F.coalesce(for_training, F.lit(False))).select(F.col(text_column).alias("text"))
    counts = spark.read.schema("hash long, n long").parquet(storage.write_table(count_words(training), f"{folder}/counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The frequent words are those whose count only HEAD_WORDS words reach; equal counts stay together.
    levels, least, held = counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator(), 1 << 62, 0
    for level in levels:
        held += level["count"]
        if held > HEAD_WORDS:
            break
        least = level["n"]
    head = counts.where(F.col("n") >= least).toPandas()
    vocabulary = Vocabulary.build(head["hash"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.int64), total, distinct)
    shared = spark.sparkContext.broadcast((vocabulary, train(training, vocabulary)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, model = shared.value
        end = int(words.classes_of(words.find(np.array([END])))[0])
        share = np.log10(np.maximum(words.mass, 1))
        for whole in batches:
            for low in range(0, len(whole), 1000):
                batch = whole.iloc[low:low + 1000]
                hashes, begins = tokens(batch["text"].tolist())
                at = words.find(hashes)
                classes = words.classes_of(at)
                own = np.where(at >= 0, np.log10(1.0 + words.counts[at]), 0) if len(words.counts) else np.zeros(len(at))
                before, last = contexts(classes, begins, end)
                learned = model.log_probabilities(before, last, classes) / np.log(10) - share[classes]
                rare = np.flatnonzero(at < 0)
                cuts = np.searchsorted(rare, begins)
                rare = hashes[rare].view(np.int64)
                n = np.diff(begins)
                yield pd.DataFrame({
                    "row": batch["row"], "id": batch["id"], "n_tokens": n, "n_known": np.add.reduceat(at >= 0, begins[:-1], dtype=np.int64), "words": np.add.reduceat(own, begins[:-1]),
                    "learned": np.add.reduceat(learned, begins[:-1]), "rare": [rare[s:e] for s, e in zip(cuts, cuts[1:], strict=False)]})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    # Written once: the row numbers below must be those of the same run, whatever happens to executors.
    scored = spark.read.parquet(storage.write_table(
        rows.mapInPandas(score, f"row long, id {kind}, n_tokens long, n_known long, words double, learned double, rare array<long>"), f"{folder}/scores"))
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(counts.where(F.col("n") < least), "hash")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_words")))
    words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), (words + F.col("learned")).alias("score"))
