"""Column lists and schemas of the raw lines, the staged rows and the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# The nine value columns of a raw transaction line, in file order.
RAW_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "status",
    "account_id",
    "fee_amount",
]

# Where a raw line came from; together they give its arrival order.
LINEAGE_COLUMNS = ["batch_date", "file_name", "line_no"]
ARRIVAL_ORDER = LINEAGE_COLUMNS

RAW_LINE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

# Columns a raw input must carry for the cleaning steps to start.
REQUIRED_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "status",
]

DERIVED_COLUMNS = [
    "net_amount",
    "is_large_transaction",
    "transaction_year",
    "transaction_month",
    "transaction_quarter",
    "processed_at",
]

FACT_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "status",
    "account_id",
    "fee_amount",
] + DERIVED_COLUMNS

PARTITION_COLUMNS = ["transaction_year", "transaction_month"]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("fee_amount", MONEY),
        T.StructField("batch_date", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("fee_amount", MONEY),
        T.StructField("net_amount", MONEY),
        T.StructField("is_large_transaction", T.IntegerType()),
        T.StructField("transaction_year", T.IntegerType()),
        T.StructField("transaction_month", T.IntegerType()),
        T.StructField("transaction_quarter", T.IntegerType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [T.StructField("stage_seq", T.LongType()), T.StructField("batch_date", T.DateType())]
    + FACT_SCHEMA.fields
)


def missing_columns(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    """The required names absent from ``columns``, in the order of ``required``."""
    present = set(columns)
    return [name for name in required if name not in present]


def validate_schema(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> bool:
    """Check that ``df`` has every required column, matched by exact name.

    Extra columns are allowed. Raises one ``ValueError`` naming every missing column.
    Only the schema is inspected, so no Spark job runs.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return True


def blank_to_null(c: Column) -> Column:
    """Null for text that is empty or only whitespace, the text itself otherwise."""
    from ledgerflow.functions.text import strip_whitespace

    return F.when(strip_whitespace(c) == "", F.lit(None)).otherwise(c)


def conform_to_fact(df: DataFrame, blank_as_null: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Shape rows exactly as the fact table stores them.

    Selects the 15 fact columns in table order and casts each to the table's type;
    with ``blank_as_null`` an empty or whitespace-only merchant or category is
    stored as null. Extra columns such as ``stage_seq`` or ``batch_date`` are dropped,
    but for those named in ``also``.
    """
    cols = []
    for field in FACT_SCHEMA.fields:
        c = F.col(field.name)
        if blank_as_null and field.name in ("merchant", "category"):
            c = blank_to_null(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols, *also)


def empty_names_to_null(df: DataFrame) -> DataFrame:
    """An empty merchant or category becomes null; one of only white space stays."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("merchant", "category")})
