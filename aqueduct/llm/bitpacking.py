"""Token-id files: each id in as few bits as the vocabulary needs.

A dataset is a folder of Parquet files whose rows are blocks of consecutive documents.  A
block holds its ids as one bit string of fixed width, so the id at place ``i`` is found at
bit ``i * bits`` without decoding what precedes it, and whole blocks unpack in a few numpy
steps.  Beside it stand the places where its documents begin.  Spark's own writer commits
the files, so a lost executor leaves neither gaps nor repeats, in any store Spark can reach.

Documents are ordered by id over the whole dataset: rows are dealt by ranges of ids and
sorted within, and the ids before each range follow from one total per range.

Defined results: a null or empty text is its end token alone.  Rows with the same id are
ordered by text.  A null id comes first.  An empty table gives an empty dataset.  Other
columns are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct.llm.tokens import encoder, vocabulary_size

BLOCK_TOKENS = 1 << 17


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a string of ``bits`` bits each, lowest bit first, filled up to 64 ids with zeros."""
    rows = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    rows.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(rows), bits), "<u8")
    for k in range(64):  # 64 ids fill `bits` words exactly; each step places one column of them
        word, shift = divmod(k * bits, 64)
        words[:, word] |= rows[:, k] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= rows[:, k] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack_bits(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from place ``first`` on; only the words that hold them are read."""
    skip = first // 64
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)[skip: -(-(first + count) // 64)]
    rows = np.zeros((len(words), 64), np.uint64)
    mask = np.uint64((1 << bits) - 1)
    for k in range(64):
        word, shift = divmod(k * bits, 64)
        found = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            found = found | words[:, word + 1] << np.uint64(64 - shift)
        rows[:, k] = found & mask
    return rows.reshape(-1)[first - 64 * skip:][:count].astype("<u4")


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, close it with ``end`` and write all ids to ``folder`` in order of id."""
    bits = max(vocabulary_size(tokenizer) - 1, end, 1).bit_length()
    kept = (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
            .repartitionByRange("doc").sortWithinPartitions("doc", "text").withColumn("part", F.spark_partition_id()))
    kind = kept.schema["doc"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = encoder(tokenizer)
        before, names, ids, held = 0, [], [], 0

        def block(part: int) -> pd.DataFrame:
            begins = np.cumsum([0, *map(len, ids)])
            return pd.DataFrame({"part": [part], "before": [before], "tokens": [held], "bits": [bits], "docs": [names],
                                 "begins": [begins[:-1]], "packed": [pack_bits(np.concatenate(ids), bits)]})

        for batch in batches:
            for name, text, part in zip(batch["doc"], batch["text"], batch["part"], strict=True):
                names.append(name)
                ids.append(code.encode(text, end))
                held += len(ids[-1])
                if held >= BLOCK_TOKENS:
                    yield block(part)
                    before, names, ids, held = before + held, [], [], 0
        if names:
            yield block(part)

    schema = f"part int, before long, tokens long, bits int, docs array<{kind}>, begins array<long>, packed binary"
    kept.mapInPandas(pack, schema).write.option("compression", "zstd").parquet(folder)


def read_ids(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of a dataset: doc, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``with_ids`` False leaves ``ids`` null where the digest will do.
    """
    blocks = spark.read.parquet(folder)
    # One row per range, so the running total is over as many rows as there were tasks.
    ranges = (blocks.groupBy("part").agg(F.sum("tokens").alias("own"))
              .select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("ahead")))
    kind = blocks.schema["docs"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                ids = unpack_bits(b.packed, b.bits, 0, b.tokens)
                ends = [*b.begins[1:], b.tokens]
                parts = [ids[s:e] for s, e in zip(b.begins, ends, strict=True)]
                yield pd.DataFrame({"doc": b.docs, "start": b.ahead + b.before + b.begins, "n_tokens": [len(p) for p in parts],
                                    "ids_crc32": [zlib.crc32(p) for p in parts],
                                    "ids": [p.astype(np.int32) for p in parts] if with_ids else None})

    return blocks.join(ranges, "part").mapInPandas(
        unpack, f"doc {kind}, start long, n_tokens long, ids_crc32 long, ids array<int>")
