"""Export the fact table to a table in an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schema import conform_to_fact

# Column types for the target table when Spark creates it.
FACT_DDL_TYPES = (
    "transaction_id VARCHAR(20), date DATE, merchant VARCHAR(100), category VARCHAR(50), "
    "amount DECIMAL(18,2), currency VARCHAR(5), status VARCHAR(20), account_id VARCHAR(20), "
    "fee_amount DECIMAL(18,2), net_amount DECIMAL(18,2), is_large_transaction SMALLINT, "
    "transaction_year SMALLINT, transaction_month SMALLINT, transaction_quarter SMALLINT, "
    "processed_at TIMESTAMP"
)


def export_to_database(
    fact: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    properties: dict[str, str] | None = None,
    partitions: int | None = None,
) -> None:
    """Write the fact rows to ``table`` over JDBC; ``mode`` is overwrite or append.

    The target is created with the fact columns when absent. Each task writes its
    rows in batches over its own connection; ``partitions`` caps the number of
    concurrent connections the database sees.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows = conform_to_fact(fact, blank_as_null=False)
    if partitions:
        rows = rows.coalesce(partitions)
    opts = dict(properties or {})
    opts.setdefault("createTableColumnTypes", FACT_DDL_TYPES)
    opts.setdefault("batchsize", "10000")
    opts.setdefault("truncate", "true")
    rows.write.jdbc(url, table, mode=mode, properties=opts)


def read_exported(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The rows the target table holds after an export."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
