"""Packing: documents into training windows of several context sizes, with next to no padding.

Each document is cut into whole windows of the longest size, and the rest is routed to the
shortest tier that holds it.  Tiers are packed from the longest down: a window starts with
its tier's longest piece, and its gap is filled with the longest piece of the same or a
shorter tier that fits; if none fits, a piece is cut to size.  What is left in the end
closes in windows of falling powers of two, so no window has padding.  Windows of one size
are then dealt to training steps of equal token counts, long documents spread evenly.

Packing is local to groups of documents of bounded size, so there is no shuffle and memory
stays flat at any input size; a long document is its own group's largest member.  A task
that runs again reads the same rows and gives the same windows.

Defined results: a null or empty text is its end token alone.  Repeated rows are packed each
on their own, told apart by their places.  An empty table gives no rows.  Other columns are not read.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.memory import trimmed
from aqueduct.llm.tokens import KEPT_PIECES, encoder

SIZES = (256, 512, 1024, 2048, 4096)
GROUP_TOKENS = 1 << 22
#: Ids handed to Spark at once, so that a group isn't copied whole on its way out.
TOKENS_AT_ONCE = 1 << 19
PIECE = "start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window_size int, step long"


def fill_windows(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Windows for documents of these lengths: size, then (document, start, length) of each piece in order."""
    longest = max(sizes)
    left: list[tuple[int, int, int]] = []  # length, document, start; sorted
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        for start in range(0, whole, longest):
            yield longest, [(doc, start, longest)]
        if n > whole:
            left.append((n - whole, doc, whole))
    left.sort()
    total = sum(n for n, _, _ in left)
    for tier, size in sorted(zip([0, *sorted(sizes)], sorted(sizes), strict=False), reverse=True):
        while left and left[-1][0] > tier and total >= size:
            gap, window = size, []
            while gap:
                k = bisect_right(left, (gap, len(lengths), 0)) - 1
                n, doc, start = left.pop(k if k >= 0 else 0)
                if n > gap:  # nothing fits: cut the shortest piece
                    insort(left, (n - gap, doc, start + gap))
                    n = gap
                window.append((doc, start, n))
                gap -= n
            total -= size
            yield size, window
    while total:  # less than any tier's window needs
        size = 1 << (total.bit_length() - 1)
        gap, window = size, []
        while gap:
            n, doc, start = left.pop()
            if n > gap:
                left.append((n - gap, doc, start + gap))
                n = gap
            window.append((doc, start, n))
            gap -= n
        total -= size
        yield size, window


def deal_steps(windows: list[tuple[int, list]], step_tokens: int) -> list[int]:
    """A step for each window: steps hold windows of one size and equal token counts, with like amounts of attention work."""
    steps, begun = [0] * len(windows), 0
    for size in sorted({s for s, _ in windows}):
        own = sorted((k for k, w in enumerate(windows) if w[0] == size), key=lambda k: -sum(p[2] ** 2 for p in windows[k][1]))
        count = -(-len(own) * size // step_tokens)
        for place, k in enumerate(own):
            row, column = divmod(place, count)
            steps[k] = begun + (column if row % 2 == 0 else count - 1 - column)
        begun += count
    return steps


def pack_documents(docs: DataFrame, tokenizer: str, end: int, sizes: Sequence[int] = SIZES, step_tokens: int = 32768,
                   id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True, kept_pieces: int = KEPT_PIECES) -> DataFrame:
    """Pack all documents; a row for each piece of a document in a window.

    ``start`` counts the document's ids before the piece, ``offset`` those before it in its window
    (``sequence_id``).  ``with_ids`` False leaves ``ids`` null where only the layout is needed.
    Fewer ``kept_pieces`` take less memory and more time, with the same result.
    """
    kept = docs.select(F.col(id_column), F.col(text_column).alias("text"), F.spark_partition_id().alias("part"))
    kind = kept.schema[0].dataType.simpleString()

    def emit(names: list, ids: list[np.ndarray], first: int) -> Iterator[pd.DataFrame]:
        windows = list(fill_windows([len(i) for i in ids], sizes))
        columns = [id_column, *(c.split()[0] for c in PIECE.split(", "))]
        rows, held = [], 0
        for k, ((size, pieces), step) in enumerate(zip(windows, deal_steps(windows, step_tokens), strict=True)):
            if held >= TOKENS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
            offset = 0
            held += size
            for doc, start, n in pieces:
                piece = ids[doc][start:start + n]
                rows.append((names[doc], start, n, piece.astype(np.int32) if with_ids else None, zlib.crc32(piece), len(ids[doc]), first + k, offset, size, first + step))
                offset += n
        yield pd.DataFrame(rows, columns=columns)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = encoder(tokenizer, kept_pieces)
        names, ids, held, first = [], [], 0, None
        for batch in batches:
            if first is None and len(batch):
                first = int(batch["part"].iloc[0]) << 40
            for name, text in zip(batch[id_column], batch["text"], strict=True):
                names.append(name)
                ids.append(code.encode(text, end))
                held += len(ids[-1])
                if held >= GROUP_TOKENS:
                    for out in emit(names, ids, first):
                        yield out
                    first = int(out["sequence_id"].max()) + 1
                    names, ids, held = [], [], 0
        if names:
            yield from emit(names, ids, first)

    return kept.mapInPandas(trimmed(pack), f"`{id_column}` {kind}, {PIECE}")
