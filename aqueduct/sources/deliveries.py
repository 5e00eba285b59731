"""Folders of delivered sheets in mixed formats, each file with headers of its own.

A delivery is a folder of CSV, XLSX and Parquet files.  Files differ in which columns they
have and in what order, so each row keeps its cells as an array and is matched with the headers
of its own file.  A large sheet may arrive in parts: a folder named like the sheet
(``north.csv/0001.csv``) whose files, in order of name, hold consecutive rows.

Rows are numbered over the whole delivery, in order of sheet name, file and row, with one
number for every row, wholly empty ones included.  So it makes no difference into how many
files, or which formats, the rows were cut.

The files are parsed once and kept as a table; everything else reads that.  A CSV file or a
workbook is one task; Parquet files are split as usual.  The numbering needs one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct.functions.text import UNICODE_WHITE_SPACE
from aqueduct.plans.storage import write_table
from aqueduct.sources.sheets import UnsupportedFormat, read_workbook_rows

FORMATS = ("csv", "xlsx", "parquet")
#: Some programs open a text file with this character.
BYTE_ORDER_MARK = "\ufeff"
#: How many files an error names.
NAMED = 20


class MissingColumn(ValueError):
    """A delivered file lacks a column that the job can't do without."""


@dataclass(frozen=True)
class Delivery:
    """``files``: file, sheet, headers.  ``rows``: file, row (from 0 in its file), row_id (over all files), cells."""

    files: DataFrame
    rows: DataFrame

    def column(self, header: str) -> Column:
        """The cell under ``header`` in rows joined with their file; null where the file has no such column."""
        return F.get("cells", F.array_position("headers", F.lit(header)) - 1)

    def table(self, headers: Sequence[str]) -> DataFrame:
        """The rows with a column for each of ``headers``."""
        joined = self.rows.join(self.files.select("file", "headers"), "file")
        return joined.select("file", "row", "row_id", *[self.column(h).alias(h) for h in headers])

    def require(self, headers: Sequence[str]) -> None:
        """Raise :class:`MissingColumn`, naming file and column, unless every file has all ``headers``."""
        lacking = F.filter(F.array(*map(F.lit, headers)), lambda h: F.array_position("headers", h) == 0)
        found = self.files.select("file", F.explode(lacking).alias("header")).orderBy("file", "header").take(NAMED)
        if found:
            raise MissingColumn("; ".join(f"{r.file}: no column {r.header!r}" for r in found))


def _glob(extension: str) -> str:
    """A file name pattern that ignores case."""
    return "*." + "".join(f"[{c}{c.upper()}]" for c in extension)


def _check_formats(files: DataFrame) -> None:
    known = F.lower(F.regexp_extract("file", r"\.([^./]*)$", 1)).isin(*FORMATS)
    other = files.where(~known).orderBy("file").take(NAMED)
    if other:
        raise UnsupportedFormat(f"expected .csv, .xlsx or .parquet files, not {', '.join(r.file for r in other)}")


def _csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    def option(reader):
        return reader.option("pathGlobFilter", _glob("csv")).option("recursiveFileLookup", True)
    # Files differ in width, and the reader wants one for all: no row has more fields than commas, and one.
    width = option(spark.read).text(folder).agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))))).first()[0]
    columns = [f"c{k}" for k in range((width or 0) + 1)]
    raw = (option(spark.read).schema(", ".join(f"{c} string" for c in columns)).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    return raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"), F.array(*columns).alias("cells"))


def _parquet_rows(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame | None:
    if not files.where(F.lower("file").endswith(".parquet")).take(1):
        return None
    raw = spark.read.option("pathGlobFilter", _glob("parquet")).option("recursiveFileLookup", True).option("mergeSchema", True).parquet(folder)
    rows = raw.select(F.col("_metadata.file_path").alias("file"), (F.col("_metadata.row_index") + 1).alias("at"),
                      F.array(*[F.col(f"`{c}`").cast("string") for c in raw.columns]).alias("cells"))
    headers = files.where(F.lower("file").endswith(".parquet")).select("file", F.lit(0).cast("long").alias("at"),
                                                                       F.array(*map(F.lit, raw.columns)).alias("cells"))
    return headers.unionByName(rows)


def read_delivery(spark: SparkSession, folder: str, out: str) -> Delivery:
    """Parse all files under ``folder`` and keep their rows under ``out``.

    Raises :class:`~aqueduct.sources.sheets.UnsupportedFormat`, naming the file, for any other
    format.  Parquet columns are read as text; one that a Parquet file lacks is null there if
    another has it.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
               .select(F.col("_metadata.file_path").alias("file")))
    _check_formats(listing)
    books = read_workbook_rows(spark, folder, _glob("xlsx")).select("file", F.col("sheet_row").alias("at"), "cells")
    parsed = _csv_rows(spark, folder).unionByName(books)
    tables = _parquet_rows(spark, folder, listing)
    landed = spark.read.parquet(write_table(parsed if tables is None else parsed.unionByName(tables), f"{out}/sheet_rows"))

    segments = F.split(F.try_url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), "/")
    parent, name = F.element_at(segments, -2), F.element_at(segments, -1)
    in_parts = parent.rlike(rf"(?i)\.({'|'.join(FORMATS)})$")
    before = F.sum("rows").over(Window.orderBy("sheet", "file")) - F.col("rows")
    files = (landed.groupBy("file").agg(F.min("at").alias("first"), (F.max("at") - F.min("at")).alias("rows"), F.min_by("cells", "at").alias("headers"))
             .withColumn("headers", F.transform("headers", lambda h: F.btrim(h, F.lit(BYTE_ORDER_MARK + UNICODE_WHITE_SPACE))))
             .withColumn("sheet", F.when(in_parts, parent).otherwise(name)).withColumn("before", before))
    files = spark.read.parquet(write_table(files, f"{out}/sheet_files"))
    row = F.col("at") - F.col("first") - 1
    rows = (landed.join(files.select("file", "first", "before"), "file").where(F.col("at") > F.col("first"))
            .select("file", row.alias("row"), (F.col("before") + row).alias("row_id"), "cells"))
    return Delivery(files.select("file", "sheet", "headers"), rows)
