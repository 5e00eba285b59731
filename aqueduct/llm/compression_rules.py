"""Quality rules: word and line repeats, and how well a text compresses.

Natural prose shrinks by a predictable amount.  Text that shrinks far more repeats itself;
text that hardly shrinks is random characters, such as encoded files or keys.  Each document
is compressed whole, which shows repeats over any distance, and in fixed chunks, which show
long junk passages inside a document that is fine on average.  Short texts compress worse, so
each length has its own limits.

Defined results: a null, empty or white text has no words, so it fails the rules and isn't
kept.  Texts under the smallest length with limits are judged by their words alone.  Every
row is judged by itself, so repeated rows get equal results; ids are carried as they are.
Texts of any length are judged whole.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.words import SPACED, hashed_words, runs

#: From so many UTF-8 bytes on: the smallest and largest compressed share that prose has.
BANDS = ((64, 0.50, 1.25), (128, 0.40, 1.05), (256, 0.35, 0.90), (512, 0.32, 0.80), (1024, 0.30, 0.72), (4096, 0.27, 0.68),
         (16384, 0.24, 0.65), (65536, 0.20, 0.65))
CHUNK_BYTES = 4096
#: A document may have this share of its bytes in chunks outside their limits.
BAD_CHUNKS = 0.25
LEVEL = 3

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
#: Like SPACED, but letters keep their case.
CASED = np.where(SPACED == 0, 0, np.maximum(np.arange(256), 1)).astype(np.uint8)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "bad_chunks", "outside"]


def outside_limits(size: int, compressed: int) -> bool:
    """Whether a piece of ``size`` bytes compressed to too few or too many bytes for its length."""
    limits = [band[1:] for band in BANDS if band[0] <= size]
    return bool(limits) and not limits[-1][0] <= compressed / size <= limits[-1][1]


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of eight that occurs twice or more among ``words`` (hashes)."""
    windows = runs(words, WINDOW_WORDS)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges[:len(windows)] += repeated
    edges[WINDOW_WORDS:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)

    def measure(text: str, words: np.ndarray) -> tuple:
        lines = [line for line in text.split("\n") if line.strip(WHITE)]
        data = text.encode("utf-8", "surrogatepass")
        whole = len(compressor.compress(data)) if data else 0
        bad = 0
        for start in range(0, len(data), CHUNK_BYTES) if len(data) > CHUNK_BYTES else ():
            chunk = data[start:start + CHUNK_BYTES]
            bad += len(chunk) * outside_limits(len(chunk), len(compressor.compress(chunk)))
        return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
                repeated_words(words), whole / len(data) if data else None, bad / len(data) if data else 0.0,
                outside_limits(len(data), whole))

    for batch in batches:
        for start in range(0, len(batch), 100):
            part = batch.iloc[start:start + 100]
            words, begin = hashed_words(part["text"], CASED)
            found = [measure(text or "", words[a:b]) for text, a, b in zip(part["text"], begin[:-1], begin[1:], strict=True)]
            yield pd.DataFrame(found, columns=MEASURES).assign(id=part["id"].array)


def judge_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, counts of words and repeats, compressed shares, ``base_failed`` and ``kept``.

    ``base_failed`` is true for fewer than 20 words, or if over 30 % of them lie in repeated
    windows of eight.  ``ratio`` is the compressed share of the whole text and ``bad_chunks``
    the share of its bytes in chunks outside their limits.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInPandas(
        _judge, f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                "ratio double, bad_chunks double, outside boolean")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (found.withColumnRenamed("id", id_column).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~F.col("outside") & (F.col("bad_chunks") <= BAD_CHUNKS)).drop("outside"))
