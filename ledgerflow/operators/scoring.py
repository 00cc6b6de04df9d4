"""Suspicious-transaction scoring beyond the large-amount flag.

Each stored transaction gets a score from independent signals:

* ``large``: the stored large-transaction flag;
* ``near_threshold``: an amount within 10% below the large-transaction threshold,
  a common way to stay under a reporting limit;
* ``round_amount``: a whole amount of at least 1,000 that is a multiple of 1,000;
* ``account_outlier``: an amount more than 3 standard deviations above the
  paying account's mean (accounts with at least 5 transactions);
* ``velocity``: the account made at least ``velocity_limit`` transactions that day;
* ``repeat_charge``: the same account, merchant, amount and date occur more than once.

Per-account and per-day figures are grouped aggregates rather than windows, so one
very busy account is combined on the map side; they are rolled up from one
aggregate of the table and joined back once, and a skewed join is split by
adaptive execution instead of landing in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import settings

WEIGHTS = {
    "large": 2,
    "near_threshold": 3,
    "round_amount": 1,
    "account_outlier": 3,
    "velocity": 2,
    "repeat_charge": 2,
}


def suspicious_transaction_scoring(
    fact: DataFrame,
    threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD,
    velocity_limit: int = 10,
    min_score: int = 0,
) -> DataFrame:
    """Every transaction with its suspicion score and the signals that fired."""
    amount = F.col("amount")
    # One aggregate at the finest grouping (account, merchant, amount, date); the
    # per-day and per-account figures are rolled up from it, joined onto it (all
    # aggregated, so small next to the table), and the table is joined once.
    keys = ["account_id", "merchant", "amount", "date"]
    x = amount.cast("double")
    finest = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("__same_n"))
    per_day = finest.groupBy("account_id", "date").agg(F.sum("__same_n").alias("__day_n"))
    per_account = finest.groupBy("account_id").agg(
        F.sum("__same_n").alias("__acct_n"),
        F.sum(x * F.col("__same_n")).alias("__sx"),
        F.sum(x * x * F.col("__same_n")).alias("__sxx"),
    )
    n = F.col("__acct_n")
    mean = F.col("__sx") / n
    var = F.when(n > 1, (F.col("__sxx") - F.col("__sx") * F.col("__sx") / n) / (n - 1))
    per_account = per_account.select(
        "account_id",
        "__acct_n",
        mean.alias("__acct_mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("__acct_sd"),
    )

    def null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
        renamed = right.select(
            *[F.col(c).alias(f"__k_{c}") for c in cols],
            *[c for c in right.columns if c not in cols],
        )
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
        return left.join(renamed, cond, "left").drop(*[f"__k_{c}" for c in cols])

    daily = null_safe(finest, per_day, ["account_id", "date"])
    figures = null_safe(daily, per_account, ["account_id"])
    joined = null_safe(fact, figures, keys)
    low = F.lit(threshold * Decimal("0.9"))
    signals = {
        "large": F.col("is_large_transaction") == 1,
        "near_threshold": (amount >= low) & (amount < F.lit(threshold)),
        "round_amount": (amount >= 1000) & ((amount % 1000) == 0),
        "account_outlier": (F.col("__acct_n") >= 5)
        & (F.col("__acct_sd") > 0)
        & (amount.cast("double") > F.col("__acct_mean") + 3 * F.col("__acct_sd")),
        "velocity": F.col("__day_n") >= velocity_limit,
        "repeat_charge": F.col("__same_n") > 1,
    }
    fired = {k: F.coalesce(v, F.lit(False)) for k, v in signals.items()}
    score = sum((F.when(c, F.lit(WEIGHTS[k])).otherwise(0) for k, c in fired.items()), F.lit(0))
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(k)) for k, c in fired.items()]), lambda x: x.isNotNull()
    )
    return joined.select(
        "transaction_id",
        "date",
        "merchant",
        "account_id",
        "amount",
        score.cast("int").alias("score"),
        reasons.alias("reasons"),
    ).where(F.col("score") >= min_score)
