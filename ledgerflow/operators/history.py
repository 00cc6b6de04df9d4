"""How transactions and reports looked over time, from the raw lines of every run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import money_average, money_share_pct
from ledgerflow.operators.cleaning import KEY, shape_lines, surviving_firsts
from ledgerflow.operators.reports import SUMMARY_MEASURES
from ledgerflow.schema import TOTAL

#: The values that make up a version of a transaction.
VERSION_COLUMNS = ["date", "merchant", "category", "amount", "currency", "status", "account_id", "fee_amount"]


def transaction_history(raw: DataFrame) -> DataFrame:
    """Every version of each transaction, with the run dates between which it held.

    The last line of an id within a run date tells its values then, standardised but not
    filtered: pending lines and invalid amounts are versions too. A version ends where a
    later run date brings other values (``valid_to``; null for the latest). Lines without
    an id are left out.
    """
    last = Window.partitionBy(KEY, "batch_date").orderBy(F.desc("file_name"), F.desc("line_no"))
    lines = raw.where(F.col(KEY).isNotNull()).withColumn("__rank", F.row_number().over(last)).where(F.col("__rank") == 1)
    states = shape_lines(lines, dt.datetime(1970, 1, 1), also=["batch_date"]).select(KEY, F.col("batch_date").alias("valid_from"), *VERSION_COLUMNS)
    in_time = Window.partitionBy(KEY).orderBy("valid_from")
    values = F.struct(*VERSION_COLUMNS)
    # A struct is never null, so the first state differs from the missing one before it.
    versions = states.withColumn("__before", F.lag(values).over(in_time)).where(~values.eqNullSafe(F.col("__before")))
    return versions.select(KEY, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *VERSION_COLUMNS)


def summary_by_run_date(raw: DataFrame) -> DataFrame:
    """The category summary of the fact table as it stood after each run date.

    The table is not built for each of them. A row that a run brings adds to its category
    from that run date on, and takes away what the id had before; so running sums of these
    changes, one per category and run date, give every report in one pass over the lines.
    """
    measures = {"count": F.lit(1), "volume": F.col("amount"), "fees": F.col("fee_amount"), "net": F.col("net_amount"), "with_fee": F.col("fee_amount").isNotNull().cast("int")}
    rows = shape_lines(surviving_firsts(raw), dt.datetime(1970, 1, 1), also=["batch_date"])
    state = F.struct("category", *[F.coalesce(c, F.lit(0)).cast(TOTAL).alias(n) for n, c in measures.items()])
    replaced = F.lag(state).over(Window.partitionBy(KEY).orderBy("batch_date"))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(name).alias("row")) for sign, name in ((1, "new"), (-1, "replaced"))]
    both = rows.select("batch_date", state.alias("new"), replaced.alias("replaced")).select("batch_date", F.explode(F.array(*signed)).alias("change"))
    changes = both.where(F.col("change.row").isNotNull()).groupBy("batch_date", F.col("change.row.category").alias("category")).agg(
        *[F.sum(F.col("change.sign") * F.col(f"change.row.{n}")).cast(TOTAL).alias(n) for n in measures]
    )
    # A report has a row for each category, also where the run changed nothing in it.
    none = [F.lit(0).cast(TOTAL).alias(n) for n in measures]
    every = raw.select("batch_date").distinct().crossJoin(changes.select("category").distinct()).select("batch_date", "category", *none)
    so_far = Window.partitionBy("category").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.union(every).groupBy("batch_date", "category").agg(*[F.sum(n).alias(n) for n in measures])
    standing = sums.select("batch_date", "category", *[F.sum(n).over(so_far).cast(TOTAL).alias(n) for n in measures]).where(F.col("count") > 0)
    count, some_fee = F.col("count").cast("bigint"), F.col("with_fee") > 0
    whole = F.sum("volume").over(Window.partitionBy("batch_date")).cast(TOTAL)
    found = standing.withColumn("__whole", whole).withColumns({
        "transaction_count": count,
        "total_volume": F.col("volume"),
        "avg_transaction": money_average(F.col("volume"), count),
        "total_fees": F.when(some_fee, F.col("fees")),
        "net_volume": F.when(some_fee, F.col("net")),
        "volume_pct": money_share_pct(F.col("volume"), F.col("__whole")),
    })
    return found.select("batch_date", "category", *SUMMARY_MEASURES)
