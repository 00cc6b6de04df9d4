"""Fault injection: a faulty copy of a clean table, for testing the cleaning steps.

Out of ``n`` input rows, exactly ``int(0.03 n)`` distinct rows are copied once to
the end, then names are blanked until exactly ``int(0.04 n)`` merchants and
``int(0.02 n)`` categories are null (more only where more were null before) and exactly ``int(0.01 n)`` amounts negated (the fee left alone), each set
chosen independently. Picks depend only on the seed and the rows, never on how
the input is partitioned.

Rows get a dense sequence number from a content hash: the rows are range-
partitioned on the hash, numbered within each partition, and offset by the sizes
of the partitions before them (a one-row-per-partition table). Exact counts then
come from permutations of that number, ``(a * seq + b) mod n < k`` with ``a``
coprime to ``n``, so no row is ever collected or ranked in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ = "ingest_seq"


def dense_sequence(
    df: DataFrame, order: list[Column], name: str = SEQ, rows: int | None = None,
    rows_per_slice: int = 2_000_000,
) -> DataFrame:
    """Number the rows 0..n-1 in ``order`` without moving them to one task.

    Rows are range-partitioned into slices of about ``rows_per_slice`` rows (at
    least one per core). The numbered result is checkpointed to the cluster's
    checkpoint folder so the numbering is computed once, even if an executor is
    lost afterwards. Spark removes that copy once nothing refers to it, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    if rows is not None:
        parts = max(parts, -(-rows // rows_per_slice))
    local = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = local.groupBy("__pid").agg(
        F.count(F.lit(1)).alias("__size"), F.min("__mid").alias("__base")
    )
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    return (
        local.join(F.broadcast(offsets.select("__pid", "__offset", "__base")), "__pid")
        .withColumn(name, (F.col("__offset") + F.col("__mid") - F.col("__base")).cast("long"))
        .drop("__pid", "__mid", "__offset", "__base")
    )


def _coprime_step(n: int, seed: int, salt: int) -> tuple[int, int]:
    """A multiplier coprime to ``n`` and an offset, both derived from the seed."""
    if n <= 1:
        return 1, 0
    a = (seed * 2654435761 + salt * 40503 + 1) % n or 1
    while math.gcd(a, n) != 1:
        a = a % (n - 1) + 1
    b = (seed * 97 + salt * 131) % n
    return a, b


def shuffled(seq: Column, n: int, seed: int, salt: int) -> Column:
    """A permutation of 0..n-1, exact for any number of rows."""
    a, b = _coprime_step(n, seed, salt)
    whole = lambda c: c.cast("decimal(19,0)")
    return ((whole(seq) * whole(F.lit(a)) + F.lit(b)) % whole(F.lit(n))).cast("long")


def _first_places(places: DataFrame, wanted: int, n: int, bins: int = 4096) -> int:
    """The bound below which exactly ``wanted`` of the distinct ``place`` values in 0..n-1 lie.

    Narrows the range by counts per bin, so at most ``bins`` rows reach the driver at a time.
    """
    low, width = 0, n
    while wanted > 0 and width > 1:
        step = -(-width // bins)
        inside = places.where((F.col("place") >= low) & (F.col("place") < low + width))
        found = dict(inside.groupBy(F.expr(f"(place - {low}) div {step}")).count().collect())
        bin_no = 0
        while bin_no < bins and found.get(bin_no, 0) < wanted:
            wanted -= found.get(bin_no, 0)
            bin_no += 1
        low, width = low + bin_no * step, step
    return low + 1 if wanted > 0 else low


def _blanked(rows: DataFrame, name: str, nulls: int, n: int, seed: int, salt: int) -> Column:
    """``name``, null in exactly ``nulls`` of the ``n`` rows; those that are null already count."""
    place = shuffled(F.col(SEQ), n, seed, salt)
    filled = rows.where(F.col(name).isNotNull()).select(place.alias("place"))
    missing = max(0, nulls - (n - filled.count()))
    return F.when(place >= _first_places(filled, missing, n), F.col(name))


def inject_faults(
    df: DataFrame,
    seed: int = 42,
    duplicate_share: float = 0.03,
    merchant_null_share: float = 0.04,
    category_null_share: float = 0.02,
    negative_share: float = 0.01,
    numbered: DataFrame | None = None,
) -> DataFrame:
    """A faulty copy of ``df`` with copied rows, blanked names and negated amounts.

    Adds ``ingest_seq`` numbering the output rows, the copies after all originals.
    ``numbered`` may give the rows already numbered 0..n-1 in ``ingest_seq``.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(SEQ, F.lit(None).cast("long")).limit(0)
    if numbered is not None:
        ordered = numbered
    else:
        content = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
        ordered = dense_sequence(df, [content, *[F.col(c) for c in df.columns]], rows=n)
    k_dup = int(duplicate_share * n)
    place = shuffled(F.col(SEQ), n, seed, 1)
    copies = ordered.where(place < k_dup).withColumn(SEQ, F.lit(n) + place)
    rows, total = ordered.unionByName(copies), n + k_dup
    negate = shuffled(F.col(SEQ), total, seed, 4) < int(negative_share * n)
    return rows.withColumns(
        {
            "merchant": _blanked(rows, "merchant", int(merchant_null_share * n), total, seed, 2),
            "category": _blanked(rows, "category", int(category_null_share * n), total, seed, 3),
            "amount": F.when(negate, -F.abs(F.col("amount"))).otherwise(F.col("amount")),
        }
    ).select(*df.columns, SEQ)
