"""Benchmark decontamination by suffix arrays over the training text.

Each task turns its documents into shards: word codes of bounded number, and a suffix array
over them.  Every suffix of every benchmark item is then looked up in each shard by binary
search, which gives all places where its next ``words`` words stand verbatim.  Places that
continue each other are joined into the longest matches.  Suffixes of the training text that
begin with fewer known words than the shortest window can match nothing and are left out of
the array; on ordinary text that is nearly all of them.

The benchmark goes to the tasks in blocks of at most ``block_words`` words, one after the
other in the same pass, so the documents are neither shuffled nor joined, whatever the size
of either side.

Defined results: null and empty texts have no words and match nothing.  An item of fewer
than ``words`` words, but not none, is one window.  Items with equal ids count as one; a
null id counts as an item of its own.  Repeated documents are searched each on their own.
Empty tables are fine on either side.  Columns named like results are replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.memory import trimmed
from aqueduct.llm.words import ALPHANUMERIC, hashed_words

SHARD_WORDS = 1 << 20
MATCH = "struct<item:string,item_start:int,start:int,length:int>"


class Windows:
    """The suffixes of a block of items, cut to one window: sorted codes, with the items each stands in."""

    def __init__(self, items: list[tuple[str | None, str | None]], words: int):
        hashes, begins = hashed_words([text for _, text in items], ALPHANUMERIC)
        self.vocabulary = np.unique(hashes)
        codes = 1 + np.searchsorted(self.vocabulary, hashes)
        self.words, self.places = words, defaultdict(dict)
        for (name, _), first, last in zip(items, begins, begins[1:], strict=False):
            for start in range(first, max(last - words + 1, min(last, first + 1))):
                window = codes[start:min(last, start + words)]
                self.places[tuple(window.tolist())].setdefault(name, int(start - first))
        self.keys = list(self.places)
        self.shortest = min(map(len, self.keys), default=words)
        low, high = np.zeros((len(self.keys), words), ">u4"), np.full((len(self.keys), words), 0xFFFFFFFF, ">u4")
        for k, key in enumerate(self.keys):
            low[k, : len(key)] = high[k, : len(key)] = key
        self.low, self.high = as_keys(low), as_keys(high)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of a text's words; 0 for those that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)


def as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian codes as strings that sort like the rows."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").reshape(-1)


def suffix_array(codes: np.ndarray, words: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where suffixes with at least ``shortest`` known words begin, in order of their first ``words`` codes, and these."""
    gaps = np.flatnonzero(np.concatenate([[0], codes, [0]]) == 0)
    room = np.diff(gaps) - shortest  # starts that each run of known words allows
    usable = room > 0
    firsts, room = gaps[:-1][usable], room[usable]
    starts = np.repeat(firsts - np.cumsum(room) + room, room) + np.arange(room.sum())
    padded = np.concatenate([codes, np.zeros(words, np.uint32)]).astype(">u4")
    keys = as_keys(padded[starts[:, None] + np.arange(words)])
    order = np.argsort(keys, kind="stable")
    return starts[order], keys[order]


def search(codes: np.ndarray, windows: Windows) -> Iterator[tuple[int, int, list]]:
    """Place, length and items with their own place, of every occurrence of every window."""
    starts, keys = suffix_array(codes, windows.words, windows.shortest)
    if not len(starts) or not windows.keys:
        return
    first, last = np.searchsorted(keys, windows.low, "left"), np.searchsorted(keys, windows.high, "right")
    for k in np.flatnonzero(last > first):
        key = windows.keys[k]
        for start in starts[first[k]:last[k]].tolist():
            yield start, len(key), windows.places[key]


def joined(found: list[tuple[int, int, dict]]) -> list[tuple]:
    """Longest matches from single windows: those that continue in both the item and the text are one."""
    open_, done = {}, []
    for start, length, places in sorted(found, key=lambda f: f[:2]):
        for name, at in places.items():
            key = (name, at - start)
            match = open_.get(key)
            if match and start <= match[2] + match[3]:
                match[3] = max(match[3], start + length - match[2])
            else:
                open_[key] = match = [name, at, start, length]
                done.append(match)
    return [tuple(m) for m in done]


def find_matches(docs: DataFrame, benchmark: DataFrame, words: int = 10, text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text", block_words: int = 1 << 20) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: an array of item, item_start, start and length, counted in words."""
    spark = docs.sparkSession
    found = (docs.withColumn("n_words", F.lit(0).cast("long")).withColumn("matches", F.array().cast(f"array<{MATCH}>")))
    schema = found.schema

    def block(items: list[tuple[str | None, str | None]], df: DataFrame) -> DataFrame:
        windows = spark.sparkContext.broadcast(Windows(items, words))  # of at most block_words words

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = windows.value
            for batch in batches:
                texts = batch[text_column].tolist()
                counts, matches = [], [[] if m is None else list(m) for m in batch["matches"]]
                for low, high in shards(texts):
                    hashes, begins = hashed_words(texts[low:high], ALPHANUMERIC)
                    counts += np.diff(begins).tolist()
                    gap = np.arange(high - low)  # a 0 between texts, so that no match spans two
                    codes = np.insert(known.codes(hashes), begins[1:], 0)
                    begins = begins[:-1] + gap
                    by_text = defaultdict(list)
                    for start, length, places in search(codes, known):
                        k = int(np.searchsorted(begins, start, "right")) - 1
                        by_text[k].append((start - int(begins[k]), length, places))
                    for k, hits in by_text.items():
                        matches[low + k] += [dict(zip(("item", "item_start", "start", "length"), m, strict=True)) for m in joined(hits)]
                yield batch.assign(n_words=counts, matches=matches)

        return df.mapInPandas(trimmed(scan), schema)

    held, size = [], 0
    for item in benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).toLocalIterator():
        held.append(tuple(item))
        size += len(item[1] or "") // 2 + 1  # at least its words
        if size >= block_words:
            found, held, size = block(held, found), [], 0
    return block(held, found)


def shards(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about as many words as a shard holds."""
    low = size = 0
    for k, text in enumerate(texts):
        size += len(text or "") // 5
        if size >= SHARD_WORDS:
            yield low, k + 1
            low, size = k + 1, 0
    if low < len(texts):
        yield low, len(texts)


def hit_words(matches: Column) -> Column:
    """How many words lie in any match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, zero, lambda a, m: F.struct(
        F.greatest(a["end"], m["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), m["end"] - F.greatest(a["end"], m["start"]))).alias("n")), lambda a: a["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Documents without a verbatim match, with their own columns only."""
    return find_matches(docs, benchmark, words).where(F.size("matches") == 0).select(*docs.columns)
