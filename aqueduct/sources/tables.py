"""The utility's raw input tables as Parquet, one file or folder per table.

The survey, the link sheet and the two billing sheets arrive as four tables
in one folder.  Bills are kept one row per sheet cell, with the raw header
text and cell text, so that no parsing happens before the jobs see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY = "building_survey"
LINKS = "subscription_blocks"
VOLUME = "billed_volume"
VALUE = "billed_value"

# Measure name of each billing table.
MEASURE_TABLES = {"volume": VOLUME, "value": VALUE}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder``; Parquet keeps scans pruned and filters pushed down."""
    return spark.read.parquet(table_path(folder, name))


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEY)


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINKS)


def read_bills(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    """Raw billing cells of one measure, ``volume`` or ``value``."""
    return read_table(spark, folder, MEASURE_TABLES[measure])
