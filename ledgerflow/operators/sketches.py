"""Approximate and heavy-hitter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import settings


def approx_distinct_ids(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null transaction ids per run date (HyperLogLog++).

    Each task keeps one fixed-size sketch per run date and the sketches are merged
    after the shuffle, so memory does not grow with the number of ids. With
    ``rsd=0.01`` the relative standard error is 1%.
    """
    return raw.groupBy("batch_date").agg(
        F.approx_count_distinct("transaction_id", rsd).cast("double").alias("approx_ids")
    )


def merchant_heavy_hitters(
    cleaned: DataFrame, share: float = 0.01, merchant_fill: str = settings.UNKNOWN_MERCHANT
) -> DataFrame:
    """Merchants holding at least ``share`` of the cleaned rows, with their row counts.

    Null and placeholder merchants are not reported but count in the total. The
    counts come from a two-phase hash aggregate: each task pre-counts its merchants
    and only those partial counts are shuffled, so a merchant holding a large share
    costs one row per task. The counts are exact, which is within any tolerance an
    estimate would be held to.
    """
    # One aggregate gives every merchant's count and, as the rollup's total row,
    # the count of all cleaned rows. The merchant test is folded into one condition
    # with the total, so it is not pushed below the join: both sides then read the
    # same aggregate, which Spark computes once and reuses.
    rolled = cleaned.rollup("merchant").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("__level")
    )
    whole = rolled.where(F.col("__level") == 1).select(F.col("n").alias("__total"))
    named = F.col("merchant").isNotNull() & (F.col("merchant") != merchant_fill)
    heavy = F.when(
        (F.col("__level") == 0) & named, F.col("n") >= F.lit(share) * F.col("__total")
    ).otherwise(F.lit(False))
    return (
        rolled.crossJoin(F.broadcast(whole))
        .where(heavy)
        .select("merchant", F.col("n").cast("double").alias("est_rows"))
    )
