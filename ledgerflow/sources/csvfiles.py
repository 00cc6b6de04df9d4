"""Read landed or staged CSV files directly from storage.

Files are read with their header, every column as text, and then selected by
name and typed. Files may differ in their headers: those with the same one are read
together, and each group is joined by column name. The missing-value tokens of
:data:`ledgerflow.settings.NULL_TOKENS` become null and money is rounded half away
from zero to two places.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import RAW_COLUMNS, validate_schema
from ledgerflow.sources.landing import is_number, null_token, to_money


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files at ``path``, those that begin with the same line together.

    Only names reach the driver, which lists the files anyway. A single file is not read.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    files = lines.inputFiles()
    if len(files) < 2:
        return [[path]]
    first = (
        lines.where(F.col("_metadata.file_block_start") == 0)
        .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
        .groupBy("file").agg(F.min_by("value", "place").alias("header"))
    )
    groups = first.groupBy(F.regexp_replace("header", "\r$", "")).agg(F.array_sort(F.collect_list("file")).alias("files"))
    return sorted([unquote(f) for f in r.files] for r in groups.select("files").collect())


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Raw transaction rows from the CSV files at ``path`` (a file, folder or glob).

    Adds ``file_name`` (the file each row came from) and ``line_no``, which rises with
    the row's place in its file, so that the rows can be cleaned in arrival order. A non-numeric amount or fee
    is read as null; use the landing parser to quarantine such lines instead. A file that
    lacks a raw column is an error. There is one scan for each distinct header.
    ``multi_line`` allows quoted newlines but stops Spark from splitting files.
    """
    groups = [_read_like_files(spark, files, multi_line) for files in files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, groups)


def _read_like_files(spark: SparkSession, files: list[str], multi_line: bool) -> DataFrame:
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(files)
    )
    validate_schema(text, RAW_COLUMNS)
    cols = []
    for c in RAW_COLUMNS:
        v = null_token(F.col(c))
        if c in ("amount", "fee_amount"):
            v = F.when(is_number(v), to_money(v))
        cols.append(v.alias(c))
    # A row takes a byte at least, so its number within a task stays below the size of
    # the part of the file that the task reads, and parts follow each other.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return text.select(
        *cols,
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.file_block_start") + row).alias("line_no"),
    )


def read_run_date_csv(spark: SparkSession, root: str, run_date: dt.date | str) -> DataFrame:
    """Every CSV file below one run date's landing folder ``{root}/{YYYY-MM-DD}/``."""
    day = run_date if isinstance(run_date, str) else run_date.isoformat()
    return read_raw_csv(spark, f"{root.rstrip('/')}/{day}/").withColumn(
        "batch_date", F.lit(day).cast("date")
    )
