"""Reports that a user writes as SQL over the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

TABLE_NAME = "fact_transactions"

#: A quarterly statement per paying account: every stored row of the quarter counts.
ACCOUNT_STATEMENT = """
SELECT account_id, COUNT(*) AS transaction_count,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_volume,
       CAST(SUM(fee_amount) AS DECIMAL(38,2)) AS total_fees
FROM fact_transactions
WHERE transaction_year = :year AND transaction_quarter = :quarter
GROUP BY account_id
"""
STATEMENT_QUARTER = {"year": 2024, "quarter": 4}


def query_fact_table(fact: DataFrame, sql: str = ACCOUNT_STATEMENT, args: Mapping[str, Any] = STATEMENT_QUARTER) -> DataFrame:
    """The rows of a SELECT statement that reads ``fact`` as ``fact_transactions``.

    ``args`` holds the values of its markers, such as ``:year``. They are bound as values and
    never read as SQL; a marker without a value is an error, and so is any statement but a
    query. Conditions on year and month, bound or not, leave out the table's other folders.
    """
    spark = fact.sparkSession
    before = spark.table(TABLE_NAME) if any(t.name == TABLE_NAME and t.isTemporary for t in spark.catalog.listTables()) else None
    fact.createOrReplaceTempView(TABLE_NAME)
    try:
        # Inside a query only another query is allowed; the line break ends a last comment.
        return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=dict(args))
    finally:
        spark.catalog.dropTempView(TABLE_NAME)
        if before is not None:
            before.createOrReplaceTempView(TABLE_NAME)
