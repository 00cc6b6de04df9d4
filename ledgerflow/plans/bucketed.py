"""The fact table in buckets by transaction id, for loads and lookups that join on it."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.warehouse import KEY, ROWS_PER_FILE

BUCKETS = 16


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket, from 0, in which Spark stores a key: the same for every table of that many buckets."""
    return F.pmod(F.hash(key), F.lit(buckets))


def bucketed_rewrite(
    spark: SparkSession, fact: DataFrame, name: str, location: str, buckets: int = BUCKETS, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Write ``fact`` in buckets by transaction id and make it readable as ``name``; returns its row count.

    Joins and groupings of ``name`` by transaction id need no shuffle of it. All rows of an
    id, null included, are in one bucket, which has several files where it is large: rows
    are dealt to tasks by bucket, id and date, so one id with very many rows is no single
    task's work. Each rewrite is a table of its own below ``location``, and ``name`` is a
    view of the latest: it changes at once, after the rewrite has succeeded. Earlier
    rewrites stay until they are dropped.
    """
    version = uuid.uuid4().hex
    table = f"{name}_{version}"
    slices = max(buckets, -(-fact.count() // rows_per_file))
    order = [bucket_of(F.col(KEY), buckets), F.col(KEY), F.col("date"), F.col("account_id"), F.col("amount")]
    writer = fact.repartitionByRange(slices, *order).write.bucketBy(buckets, KEY).sortBy(KEY)
    writer.option("path", f"{location.rstrip('/')}/{version}").saveAsTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return spark.table(name).count()


def with_buckets(table: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows with the number of the bucket that holds each."""
    return table.withColumn("bucket", bucket_of(F.col(KEY), buckets))
