"""Reading spreadsheet exports (CSV, XLSX, Parquet) as raw text with their row order kept.

Row order matters to the utility's rules (the first row for a subscription
wins), so every reader returns ``row``, the 0-based position of the data row
in its source, counted across files in path order.  Positions are assigned
without a global sort: each file (or split) is counted once, the counts are
turned into offsets over that small per-split table, and each row adds its
offset to its position within the split.
"""

from __future__ import annotations

import ctypes
import itertools
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct.sources import workbooks

# Cell texts that CSV exports use for an empty cell.
CSV_NULL_TOKENS = ("N/A", "NA", "null")


def _dense_row_numbers(df: DataFrame, split_cols: list[str], position: str) -> DataFrame:
    """Add ``row``: ``position`` within its split plus the number of rows in earlier splits."""
    splits = df.groupBy(*split_cols).agg(F.min(position).alias("_first"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.orderBy(*split_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split_cols, "_first", F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_offset"))
    return (df.join(offsets, split_cols)
            .withColumn("row", (F.col("_offset") + F.col(position) - F.col("_first")).cast("long"))
            .drop("_first", "_offset", *split_cols, position))


def _null_tokens(c: str, tokens: tuple[str, ...]) -> F.Column:
    return F.when((F.col(c) == "") | F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c))


def read_csv_sheet(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """A CSV export with a header row: every column as raw text plus ``row``.

    Quoted fields may hold commas, doubled quotes and line breaks; text keeps
    its spaces, tabs and Unicode.  Empty fields, and any of ``null_tokens``,
    are null.  Multi-line records make each file one task.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8").csv(path))
    cols = raw.columns
    tagged = raw.select(*[_null_tokens(c, null_tokens).alias(c) for c in cols],
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_pos"))
    return _dense_row_numbers(tagged, ["_file", "_start"], "_pos").select("row", *cols)


def read_parquet_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as raw text plus ``row`` (row order within each file, files in path order)."""
    raw = spark.read.parquet(path)
    cols = raw.columns
    tagged = raw.select(*[F.col(c).cast("string").alias(c) for c in cols],
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.row_index").alias("_pos"))
    return _dense_row_numbers(tagged, ["_file"], "_pos").select("row", *cols)


# --- XLSX ---------------------------------------------------------------------------------------

#: Workbook rows handed to Spark at once.
ROWS_AT_ONCE = 2000


_ROW_SCHEMA = pa.schema([("file", pa.string()), ("sheet_row", pa.int64()), ("cells", pa.list_(pa.string()))])


def give_memory_back() -> None:
    """Give the system what this process has freed; the C library otherwise keeps it, and a worker serves many workbooks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
    if trim:
        trim(0)


def _rows_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spark sends many small files at once; one at a time is taken out and parsed."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            numbered = enumerate(workbooks.workbook_rows(content.as_py()))
            while rows := list(itertools.islice(numbered, ROWS_AT_ONCE)):
                yield pa.record_batch([[path.as_py()] * len(rows), *map(list, zip(*rows, strict=True))], schema=_ROW_SCHEMA)
            give_memory_back()


def read_workbook_rows(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Every row of the first sheet of each workbook under ``path``: ``file, sheet_row, cells``, from 0.

    Workbooks are zip archives and cannot be split, so each file is one unit of work (a sheet
    holds 1,048,576 rows at most); its rows leave in small batches as they are parsed.
    """
    for module in (workbooks, sys.modules[__name__]):  # executors need not have this package installed
        cloudpickle.register_pickle_by_value(module)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(path))
    return files.select(F.col("_metadata.file_path").alias("path"), "content").mapInArrow(
        _rows_of_files, "file string, sheet_row long, cells array<string>")


def read_workbook_cells(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Every non-empty cell of those rows: ``file, sheet_row, column, text``."""
    cells = read_workbook_rows(spark, path, pattern).select("file", "sheet_row", F.posexplode("cells").alias("column", "text"))
    return cells.where(F.col("text").isNotNull())


def workbook_table(cells: DataFrame) -> DataFrame:
    """Cells of sheets with a header row as ``file, sheet_row, header, text`` (data rows only)."""
    headers = cells.where(F.col("sheet_row") == 0).select("file", "column", F.col("text").alias("header"))
    return (cells.where(F.col("sheet_row") > 0).join(headers, ["file", "column"], "left")
            .select("file", "sheet_row", "header", "text"))


def read_xlsx_sheet(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The first sheet of a workbook as raw text columns ``columns`` plus 0-based data ``row``; empty rows count.

    ``path`` may be a folder of workbooks that hold a long sheet's consecutive rows, each with a header row.
    """
    rows = read_workbook_rows(spark, path)
    before = F.sum("rows").over(Window.orderBy("file")) - F.col("rows")
    files = (rows.groupBy("file").agg(F.min_by("cells", "sheet_row").alias("headers"), F.max("sheet_row").alias("rows"))
             .select("file", "headers", before.alias("before")))
    return (rows.where(F.col("sheet_row") > 0).join(files, "file")
            .select((F.col("before") + F.col("sheet_row") - 1).alias("row"),
                    *[F.get("cells", F.array_position("headers", F.lit(c)) - 1).alias(c) for c in columns]))


# --- dispatch by extension ----------------------------------------------------------------------

class UnsupportedFormat(ValueError):
    """The file's extension names no supported format."""


def format_of(path: str) -> str:
    """``csv``, ``xlsx`` or ``parquet`` from the file extension, ignoring case."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if ext not in ("csv", "xlsx", "parquet"):
        raise UnsupportedFormat(f"cannot read {name!r}: expected a .csv, .xlsx or .parquet file")
    return ext


def read_any(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read an input table by its extension (ignoring case); every cell as raw text, plus ``row``.

    ``columns`` names the header cells to keep (needed for workbooks, whose
    header is only known once read); other formats keep every column.
    """
    fmt = format_of(path)
    if fmt == "csv":
        return read_csv_sheet(spark, path)
    if fmt == "parquet":
        return read_parquet_sheet(spark, path)
    if columns is None:
        raise ValueError("reading a workbook needs the header names to keep")
    return read_xlsx_sheet(spark, path, columns)


# Header of the survey sheet and the column each header becomes.
SURVEY_HEADERS = {"X": "x", "Y": "y", "Zone": "zone", "Block Number": "block_number", "DMA": "dma", "Status": "status"}
SURVEY_TYPES = {"x": "double", "y": "double", "zone": "long", "block_number": "long", "dma": "long", "status": "string"}


def read_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """A building-survey CSV as the survey table: ``row_id`` is the data line's 0-based position.

    Status text is kept exactly as written; an empty field or ``N/A``, ``NA``
    or ``null`` is null.  A missing column is added as null.
    """
    sheet = read_csv_sheet(spark, path, CSV_NULL_TOKENS)
    present = set(sheet.columns)
    cols = [(F.col(f"`{h}`") if h in present else F.lit(None)).try_cast(SURVEY_TYPES[c]).alias(c)
            for h, c in SURVEY_HEADERS.items()]
    return sheet.select(F.col("row").alias("row_id"), *cols)
