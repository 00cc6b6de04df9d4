"""Readers for the project's stored tables.

Each table is one Parquet dataset named ``{root}/{name}.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "txn_raw"
LANDING_TABLE = "landing_lines"
STAGED_TABLE = "txn_staged"
FACT_TABLE = "fact_txn"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw transaction lines as landed: nine value columns plus their lineage."""
    return read_table(spark, root, RAW_TABLE)


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files as text, one row per physical line."""
    return read_table(spark, root, LANDING_TABLE)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows written by daily runs and waiting to be loaded."""
    return read_table(spark, root, STAGED_TABLE)


def fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact table as loaded so far."""
    return read_table(spark, root, FACT_TABLE)
