"""ledgerflow: a Spark-native batch and streaming ETL library for payment transactions.

Raw transaction lines are parsed, de-duplicated, validated, standardised and enriched,
loaded into a partitioned fact table with repeatable upserts and per-date reloads,
and summarised into category, merchant, risk and data-quality reports.

Every operator is a function from DataFrame to DataFrame built from Spark SQL
built-ins, so Catalyst can push filters and projections into the scans and keep the
work inside whole-stage code generation. Money is DECIMAL(18,2) throughout.
"""

__version__ = "0.1.0"
