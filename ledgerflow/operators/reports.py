"""Business reports over the fact table, or over freshly cleaned rows.

Every grouped report aggregates with Spark's two-phase hash aggregate, so a hot
group (one merchant may hold a tenth of all rows) is combined on the map side
and only one partial row per group and partition is shuffled. Shares of a total are
taken over the already aggregated rows with a window (one row per group), so the
input is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import settings
from ledgerflow.functions.money import money_average, money_share_pct, total
from ledgerflow.schema import TOTAL

SUMMARY_MEASURES = [
    "transaction_count",
    "total_volume",
    "avg_transaction",
    "total_fees",
    "net_volume",
    "volume_pct",
]


def _measures(with_net: bool = True) -> list[Column]:
    cols = [
        F.count(F.lit(1)).alias("transaction_count"),
        total(F.col("amount")).alias("total_volume"),
        total(F.col("fee_amount")).alias("total_fees"),
    ]
    if with_net:
        cols.append(total(F.col("net_amount")).alias("net_volume"))
    return cols


def volume_summary(
    df: DataFrame, keys: Sequence[str], share_within: Sequence[str] = ()
) -> DataFrame:
    """Count, volume, half-up average, fees, net volume and volume share per group.

    ``keys`` are the grouping columns; ``volume_pct`` is each group's share of the
    total volume of its ``share_within`` group (of everything when empty). Null keys
    form one group.
    """
    grouped = df.groupBy(*keys).agg(*_measures())
    grouped = grouped.withColumn(
        "avg_transaction", money_average(F.col("total_volume"), F.col("transaction_count"))
    )
    # The share's denominator is summed over the grouped rows, not the input, so the
    # input is scanned and shuffled once; the window only moves one row per group.
    whole = F.sum("total_volume").over(Window.partitionBy(*share_within)).cast(TOTAL)
    shared = grouped.withColumn("__whole", whole)
    out = shared.withColumn(
        "volume_pct", money_share_pct(F.col("total_volume"), F.col("__whole"))
    )
    return out.select(*keys, *SUMMARY_MEASURES)


def category_summary(fact: DataFrame) -> DataFrame:
    """Per stored category: count, volume, average, fees, net volume and share of all volume.

    Ordered by total volume descending, then category.
    """
    return volume_summary(fact, ["category"]).orderBy(
        F.col("total_volume").desc(), F.col("category").asc_nulls_first()
    )


def daily_category_summary(fact: DataFrame) -> DataFrame:
    """The category summary per transaction date, each share taken of that date's volume."""
    return volume_summary(fact, ["date", "category"], share_within=["date"]).orderBy(
        F.col("date").asc_nulls_first(),
        F.col("total_volume").desc(),
        F.col("category").asc_nulls_first(),
    )


def monthly_category_summary(fact: DataFrame) -> DataFrame:
    """The category summary per stored year-month partition, shares taken of that month."""
    months = ["transaction_year", "transaction_month"]
    return volume_summary(fact, months + ["category"], share_within=months).orderBy(
        F.col("transaction_year").asc_nulls_first(),
        F.col("transaction_month").asc_nulls_first(),
        F.col("total_volume").desc(),
        F.col("category").asc_nulls_first(),
    )


def exclude_unknown_merchant(
    df: DataFrame, placeholder: str = settings.UNKNOWN_MERCHANT
) -> DataFrame:
    """Drop rows whose merchant is null or exactly the placeholder."""
    return df.where(F.col("merchant").isNotNull() & (F.col("merchant") != placeholder))


def merchant_totals(df: DataFrame) -> DataFrame:
    """Per merchant as stored: count, volume, half-up average and fees; unknowns left out."""
    grouped = exclude_unknown_merchant(df).groupBy("merchant").agg(*_measures(with_net=False))
    return grouped.select(
        "merchant",
        "transaction_count",
        "total_volume",
        money_average(F.col("total_volume"), F.col("transaction_count")).alias(
            "avg_transaction"
        ),
        "total_fees",
    )


def merchant_performance(df: DataFrame, top_n: int = settings.TOP_MERCHANTS) -> DataFrame:
    """The ``top_n`` merchants by gross volume, ties broken by name.

    Planned as a top-k (each partition keeps its best ``top_n`` before one merge),
    so the sort never sees more than ``top_n`` rows per partition.
    """
    return (
        merchant_totals(df)
        .orderBy(F.col("total_volume").desc(), F.col("merchant").asc())
        .limit(top_n)
    )


RISK_COLUMNS = [
    "transaction_id",
    "date",
    "merchant",
    "category",
    "amount",
    "currency",
    "account_id",
]


def risk_report(fact: DataFrame) -> DataFrame:
    """Every row whose stored large-transaction flag is 1, largest amount first."""
    return (
        fact.where(F.col("is_large_transaction") == 1)
        .select(*RISK_COLUMNS)
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_first())
    )


def large_transactions(
    cleaned: DataFrame, threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD
) -> DataFrame:
    """Cleaned rows whose amount is at least ``threshold``, largest first."""
    return (
        cleaned.where(F.col("amount") >= F.lit(threshold))
        .select(*RISK_COLUMNS)
        .orderBy(F.col("amount").desc(), F.col("transaction_id").asc_nulls_first())
    )


def executive_kpis(fact: DataFrame, placeholder: str = settings.UNKNOWN_MERCHANT) -> DataFrame:
    """One row of headline figures, also for an empty table.

    Row count, total volume (0.00 when empty), half-up average (0.00 when empty),
    count of stored large-transaction flags, and the top merchant of
    :func:`merchant_performance` with its volume (null when there is none).

    One scan: rows are grouped by merchant once (map-side combined), and both the
    totals and the top merchant are aggregates of those grouped rows.
    """
    per_merchant = fact.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n"),
        total(F.col("amount")).alias("volume"),
        F.count_if(F.col("is_large_transaction") == 1).alias("flagged"),
    )
    eligible = F.col("merchant").isNotNull() & (F.col("merchant") != placeholder)
    rank = F.struct((-F.col("volume")).alias("v"), F.col("merchant").alias("m"))
    best = F.min_by(
        F.when(eligible, F.struct(F.col("merchant").alias("m"), F.col("volume").alias("v"))),
        F.when(eligible & F.col("volume").isNotNull(), rank),
    )
    head = per_merchant.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum("volume").cast(TOTAL), F.lit(Decimal("0.00")).cast(TOTAL)).alias(
            "total_volume"
        ),
        F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint").alias("flagged_count"),
        best.alias("top"),
    )
    avg = F.coalesce(
        money_average(F.col("total_volume"), F.col("total_records")),
        F.lit(Decimal("0.00")).cast(TOTAL),
    )
    return head.select(
        "total_records",
        "total_volume",
        avg.alias("avg_transaction"),
        "flagged_count",
        F.col("top.m").alias("top_merchant"),
        F.col("top.v").cast(TOTAL).alias("top_merchant_volume"),
    )


def fact_partition_stats(fact: DataFrame) -> DataFrame:
    """Per stored (year, month) partition: rows, volume, date range and distinct ids."""
    return (
        fact.groupBy("transaction_year", "transaction_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            total(F.col("amount")).alias("total_volume"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.count_distinct("transaction_id").alias("distinct_ids"),
        )
        .orderBy(
            F.col("transaction_year").asc_nulls_first(),
            F.col("transaction_month").asc_nulls_first(),
        )
    )


def currency_summary(fact: DataFrame) -> DataFrame:
    """Per stored currency: count, volume, half-up average and share of all volume.

    Amounts are summed in their own currency, with no conversion, so the share
    compares nominal amounts only.
    """
    grouped = fact.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transaction_count"), total(F.col("amount")).alias("total_volume")
    )
    whole = F.sum("total_volume").over(Window.partitionBy()).cast(TOTAL)
    return (
        grouped.withColumn("__whole", whole)
        .select(
            "currency",
            "transaction_count",
            "total_volume",
            money_average(F.col("total_volume"), F.col("transaction_count")).alias(
                "avg_transaction"
            ),
            money_share_pct(F.col("total_volume"), F.col("__whole")).alias("volume_pct"),
        )
        .orderBy(F.col("total_volume").desc(), F.col("currency").asc_nulls_first())
    )


def account_velocity(fact: DataFrame, min_count: int = 2, min_volume: Decimal = settings.LARGE_TRANSACTION_THRESHOLD) -> DataFrame:
    """Accounts that move at least ``min_volume`` in at least ``min_count`` rows on one day."""
    days = fact.where(F.col("account_id").isNotNull() & F.col("date").isNotNull()).groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").cast(TOTAL).alias("total_volume")
    )
    return days.where((F.col("transaction_count") >= min_count) & (F.col("total_volume") >= F.lit(min_volume)))


def late_line_impact(cleaned: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per transaction date and category, the daily report as published and as reloaded.

    ``cleaned`` rows carry the ``batch_date`` of their line. A row is late when that is
    ``late_after_days`` or more after its date; the published report lacks the late rows.
    Both states are sums of one aggregate, and their shares are taken of the date's volume
    in the same state (``published_pct`` is null where nothing had been published). Rows
    without a date are left out.
    """
    published = F.datediff(F.col("batch_date"), F.col("date")) < late_after_days
    amount = F.col("amount")
    grouped = cleaned.where(F.col("date").isNotNull()).groupBy("date", "category").agg(
        F.count_if(published).alias("published_count"),
        F.count(F.lit(1)).alias("reloaded_count"),
        F.coalesce(total(F.when(published, amount)), F.lit(0)).cast(TOTAL).alias("published_volume"),
        total(amount).alias("reloaded_volume"),
    )
    whole = lambda c: F.sum(c).over(Window.partitionBy("date")).cast(TOTAL)
    shared = grouped.withColumns({f"__{s}": whole(f"{s}_volume") for s in ("published", "reloaded")})
    return shared.select(
        *grouped.columns,
        *[money_share_pct(F.col(f"{s}_volume"), F.col(f"__{s}")).alias(f"{s}_pct") for s in ("published", "reloaded")],
    )
