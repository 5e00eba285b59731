"""Document quality by attention-based multiple-instance learning.

A label says whether a document is good, not which part makes it so.  Every passage is
encoded from its characters and words; a gated attention layer, learned from the document
labels alone, weighs the passages, and the weighted mean of their codes gives the score.
So one bad passage in a long document counts as much as the labels say it should.

Scores depend on nothing but the text.  Training takes at most ``most_labelled`` labelled
documents, those first in order of their ids' hashes; everything else covers all rows.

Defined results: a null or empty text is a single empty passage.  Texts are scored whole,
whatever their length.  Labels that are null, or of ids that no document has, are left out;
without both labels among the rest, every score is the share of good ones (1 if there are
none).  Repeated rows get equal scores.  Other columns pass through; ``score`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.memory import trimmed
from aqueduct.llm.words import SPACED, hashed_words

PASSAGE_WORDS = 64
#: Kinds of bytes that are counted: lower case, capitals, digits, beyond ASCII, and marks one by one or in groups.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "|", "#$%&*", "\"'()-:;", "<>/\\=+@[]^_`{}~", "\n", " \t\r")
_KIND = np.full(256, len(_KINDS), np.int64)
for _k, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _k
FEATURES = len(_KINDS) + 5


def encode_passages(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of 64 words, and where each text's passages begin (one more entry than texts)."""
    hashes, begins = hashed_words(texts, SPACED)
    counts = np.diff(begins)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    bounds = np.concatenate([[0], np.cumsum(passages)])
    of_text = np.repeat(np.arange(len(texts)), passages)
    of_word = np.repeat(bounds[:-1], counts) + (np.arange(len(hashes)) - np.repeat(begins[:-1], counts)) // PASSAGE_WORDS
    total = int(bounds[-1])
    words = np.bincount(of_word, minlength=total).astype(float)
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])])
    order = np.lexsort((hashes, of_word))
    repeats = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (of_word[order][1:] == of_word[order][:-1])])
    kinds = np.zeros((total, len(_KINDS) + 1))
    for k, text in enumerate(texts):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
        space = (SPACED[data] == 0)
        first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))[::PASSAGE_WORDS] if len(data) else []
        edges = np.concatenate([[0], first[1:], [len(data)]]).astype(np.int64)
        size = len(edges) - 1
        place = np.repeat(np.arange(size), np.diff(edges))
        width = len(_KINDS) + 1
        kinds[bounds[k]:bounds[k] + size] = np.bincount(place * width + _KIND[data], minlength=size * width).reshape(size, width)
    length = np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    per_word = 1 / np.maximum(words, 1)
    rest = np.column_stack([words / PASSAGE_WORDS, np.log1p(length[:, 0] * per_word), np.bincount(of_word, same, total) * per_word, np.bincount(of_word[order], repeats, total) * per_word])
    return np.hstack([np.sqrt(kinds / length), rest]).astype(np.float32), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage code, the attention gate and the document score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, bounds[:-1], np.diff(bounds)
        x = (x - self.centre) / self.scale
        code = np.tanh(x @ w["code"] + w["code_bias"])
        left, right = np.tanh(code @ w["left"]), _sigmoid(code @ w["right"])
        pull = (left * right) @ w["pull"]
        pull = np.exp(pull - np.repeat(np.maximum.reduceat(pull, starts), sizes))
        attention = pull / np.repeat(np.add.reduceat(pull, starts), sizes)
        mean = np.add.reduceat(attention[:, None] * code, starts)
        return {"x": x, "code": code, "left": left, "right": right, "attention": attention, "mean": mean,
                "score": _sigmoid(mean @ w["out"] + w["out_bias"])}

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return self.forward(*encode_passages(texts))["score"] if len(texts) else np.zeros(0)


def train_model(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 256, rate: float = 0.005) -> AttentionModel:
    """Fit all layers together to the document labels (Adam on the log loss, fixed seed)."""
    rng = np.random.default_rng(7)
    share = labels.mean() if len(labels) else 1.0
    shapes = {"code": (x.shape[1], width), "code_bias": (width,), "left": (width, width), "right": (width, width), "pull": (width,), "out": (width,), "out_bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if "bias" not in k else np.zeros(s) for k, s in shapes.items()}
    if not 0 < share < 1:
        w["out"], w["out_bias"] = np.zeros(width), np.array([30.0 if share else -30.0])
        return AttentionModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), w)
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3, w)
    mean, square = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    sizes, step = np.diff(bounds), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, -(-len(order) // batch)):
            step += 1
            own = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in chosen])
            ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
            f = model.forward(x[own], ends)
            error = (f["score"] - labels[chosen]) / len(chosen)
            to_mean = np.repeat(error[:, None] * w["out"], sizes[chosen], axis=0)
            to_attention = (to_mean * f["code"]).sum(axis=1)
            weighted = np.repeat(np.add.reduceat(f["attention"] * to_attention, ends[:-1]), sizes[chosen])
            to_pull = f["attention"] * (to_attention - weighted)
            gate = to_pull[:, None] * w["pull"]
            to_left = gate * f["right"] * (1 - f["left"] ** 2)
            to_right = gate * f["left"] * f["right"] * (1 - f["right"])
            to_code = f["attention"][:, None] * to_mean + to_left @ w["left"].T + to_right @ w["right"].T
            to_code *= 1 - f["code"] ** 2
            slope = {"code": f["x"].T @ to_code, "code_bias": to_code.sum(axis=0), "left": f["code"].T @ to_left, "right": f["code"].T @ to_right,
                     "pull": (f["left"] * f["right"]).T @ to_pull, "out": f["mean"].T @ error, "out_bias": error.sum(keepdims=True)}
            for k, g in slope.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> AttentionModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 0 or 1."""
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("id is not null and label is not null")
              .orderBy(F.xxhash64("id"), "id").limit(most_labelled))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, bounds = encode_passages(batch["text"].tolist())
                yield pd.DataFrame({"id": batch["id"].astype(str), "label": batch["label"], "size": np.diff(bounds),
                                    "x": [x[s:e].tobytes() for s, e in zip(bounds, bounds[1:], strict=False)]})

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id")  # at most most_labelled rows of two numbers
            .mapInPandas(trimmed(encode), "id string, label double, size int, x binary").toPandas().sort_values(["id", "x"]))
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES)
    return train_model(x, np.concatenate([[0], np.cumsum(rows["size"])]).astype(np.int64), rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: AttentionModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where a good label is likelier."""
    out = docs.withColumn("score", F.lit(0.0))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[text_column].tolist()
            yield batch.assign(score=np.concatenate([np.zeros(0), *(model.score(texts[k:k + 500]) for k in range(0, len(texts), 500))]))

    return out.mapInPandas(trimmed(scan), out.schema)
