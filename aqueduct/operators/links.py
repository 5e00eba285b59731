"""The subscription-to-block sheet: clean keys, report bad cells, keep the first row per subscription.

Keys are typed by hand.  A blank key becomes 0 (and so may meet a real
block 0); a fractional key is truncated; any other text makes the row
invalid, and it is reported and dropped.  A subscription listed on several
rows belongs to the block of its earliest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.text import (
    is_fractional,
    is_missing,
    is_non_numeric,
    parse_key_or_zero,
)

KEY_COLUMNS = ("subscription_number", "block_number")


def parsed_link_rows(raw: DataFrame) -> DataFrame:
    """Every sheet row with parsed keys and a ``valid`` flag."""
    sub = F.col("subscription_number")
    blk = F.col("block_number")
    sub_id = parse_key_or_zero(sub)
    blk_id = parse_key_or_zero(blk)
    return raw.select(
        "row_id", "subscription_number", "block_number",
        sub_id.alias("subscription_id"), blk_id.alias("block_id"),
        (sub_id.isNotNull() & blk_id.isNotNull()).alias("valid"),
    )


def bad_link_cells(raw: DataFrame) -> DataFrame:
    """Key cells that are neither blank nor numeric: ``row_id``, ``column``, ``raw_value``."""
    cells = raw.select(
        "row_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in KEY_COLUMNS
        ])).alias("cell"),
    ).select("row_id", "cell.column", "cell.raw_value")
    return cells.where(is_non_numeric(F.col("raw_value")))


def clean_links(raw: DataFrame) -> DataFrame:
    """One row per subscription: its block, from the valid row with the smallest ``row_id``.

    ``min_by(block_id, row_id)`` aggregates partially on each partition, so a
    subscription repeated on many rows never gathers into one task.
    """
    return (parsed_link_rows(raw).where("valid")
            .groupBy("subscription_id")
            .agg(F.min_by("block_id", "row_id").alias("block_id"), F.min("row_id").alias("row_id")))


def link_quality_report(raw: DataFrame) -> DataFrame:
    """One row summarising what cleaning did to the link sheet."""
    rows = parsed_link_rows(raw)
    sub, blk = F.col("subscription_number"), F.col("block_number")
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_missing(sub)).alias("missing_subscription"),
        F.count_if(is_missing(blk)).alias("missing_block"),
        F.count_if(~F.col("valid")).alias("non_numeric_rows"),
        F.count_if(F.col("valid") & (is_fractional(sub) | is_fractional(blk))).alias("fractional_keys"),
        F.count_if(F.col("valid")).alias("valid_rows"),
        F.count_distinct(F.when(F.col("valid"), F.col("subscription_id"))).alias("subscriptions"),
    )
    return counts.select(
        "rows", "missing_subscription", "missing_block", "non_numeric_rows", "fractional_keys",
        (F.col("valid_rows") - F.col("subscriptions")).alias("later_duplicates"),
        "subscriptions",
    )
