"""Structured Streaming versions of the cleaning, loading and monitoring jobs.

Sources are folders of Parquet files that land over time (one or more files per
run date); ``maxFilesPerTrigger`` bounds each micro-batch. Every job keeps its
progress in a checkpoint folder, so a restart neither repeats nor loses output.

Per-id state (the first line seen of each id) is a Spark stateful streaming
aggregation, kept in the state store. The other jobs use ``foreachBatch``, which
gives each micro-batch the full batch DataFrame API. Outputs are written per epoch (``epoch=<id>`` folders,
replaced when an epoch is replayed after a failure) and each epoch reads only the
outputs of earlier epochs, so a replayed epoch produces exactly what it produced
the first time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerflow.functions.money import money_average, money_share_pct
from ledgerflow.operators import cleaning, quality
from ledgerflow.plans import publish, warehouse
from ledgerflow.schema import (
    ARRIVAL_ORDER,
    FACT_COLUMNS,
    FACT_SCHEMA,
    RAW_LINE_SCHEMA,
    STAGED_SCHEMA,
    TOTAL,
    conform_to_fact,
)
from ledgerflow.session import RECOMMENDED_CONF
from ledgerflow.sources import landing

KEY = "transaction_id"
EPOCH = "epoch"
FILES = "files"

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of the Parquet files landing in ``source``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream that keeps its state on local disk rather than the heap, unless the session chose a store.

    A stream takes over the session's settings when it starts, so the session gets its own back at once.
    """
    if spark.conf.get(STATE_PROVIDER, None) is not None:
        return writer.start()
    spark.conf.set(STATE_PROVIDER, RECOMMENDED_CONF[STATE_PROVIDER])
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_PROVIDER)


def _epoch_dir(root: str, epoch_id: int) -> str:
    return f"{root}/{EPOCH}={epoch_id}"


# Cleaning ----------------------------------------------------------------------------


def stream_clean_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Clean raw lines continuously; each transaction id is considered once, ever.

    A stateful streaming aggregation keyed by id keeps, in the state store, only
    the arrival key (run date, file, line) of the first line seen of each id and the
    time of the micro-batch that brought it (``current_timestamp()`` is fixed per
    micro-batch, also on replay), so the state stays small however long the lines
    are. In update mode every micro-batch receives the ids it touched; those whose
    first line arrived in this very micro-batch are new. Their lines are fetched
    from the source by arrival key (a read pruned to the run dates involved), go
    through the remaining cleaning steps, stamped with the time the micro-batch
    ran, and are appended to ``{output}/rows``. ``{output}/firsts`` holds the keys.
    """
    rows_root, firsts_root = f"{output}/rows", f"{output}/firsts"
    first = F.struct("__seen_at", *ARRIVAL_ORDER)
    firsts = (
        file_stream(spark, source, RAW_LINE_SCHEMA, max_files_per_trigger)
        .withColumn("__seen_at", F.current_timestamp())
        .groupBy(KEY)
        .agg(F.min(first).alias("__first"), F.max("__seen_at").alias("__now"))
    )

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        bs = batch.sparkSession
        new = batch.where(F.col("__first.__seen_at") == F.col("__now")).select(
            *[F.col(f"__first.{c}").alias(c) for c in ARRIVAL_ORDER],
            F.unix_micros("__now").alias("__ran_at"),
        )
        # The keys are read twice; written once, they run the stateful step once.
        new.write.mode("overwrite").parquet(_epoch_dir(firsts_root, epoch_id))
        new = bs.read.schema(new.schema).parquet(_epoch_dir(firsts_root, epoch_id))
        runs = new.select("batch_date", "__ran_at").distinct().collect()
        dates = [r.batch_date for r in runs]
        ran_at = dt.datetime.fromtimestamp(runs[0][1] / 1e6 if runs else 0, dt.timezone.utc)
        lines = (
            bs.read.schema(RAW_LINE_SCHEMA)
            .parquet(source)
            .where(F.col("batch_date").isin(dates))
        )
        matched = lines.join(new, [*ARRIVAL_ORDER], "left_semi")
        # Lines delivered twice are identical copies; keep one.
        fresh = matched.dropDuplicates([*ARRIVAL_ORDER])
        steps = cleaning.filter_completed(
            cleaning.standardize_formats(
                cleaning.impute_missing_values(cleaning.remove_invalid_amounts(fresh))
            ),
            normalized=True,
        )
        cleaned = conform_to_fact(cleaning.enrich_transactions(steps, run_ts=ran_at))
        cleaned.write.mode("overwrite").parquet(_epoch_dir(rows_root, epoch_id))

    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    return _run(_start_with_state_on_disk(spark, writer), wait)


def cleaned_stream_rows(spark: SparkSession, output: str) -> DataFrame:
    """Every row :func:`stream_clean_ingest` has emitted so far."""
    root = f"{output}/rows"
    full = T.StructType(FACT_SCHEMA.fields + [T.StructField(EPOCH, T.LongType())])
    return spark.read.schema(full).option("basePath", root).parquet(root).select(*FACT_COLUMNS)


# Running totals ----------------------------------------------------------------------


def stream_category_totals(
    spark: SparkSession,
    cleaned_output: str,
    totals: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Running per-category totals of the cleaned stream, published after each micro-batch.

    ``{totals}/sums`` holds one small set of category sums for each epoch of the
    cleaned rows, with a mark of the files they were summed from. A micro-batch only says
    which of these epochs have new files. Unless the mark says that all files of an epoch
    are in already, its sums are computed again from all its rows and replaced. So an epoch
    is summed once, however many micro-batches its files are spread over, and counts once
    when the cleaning stream wrote it again after a stop. The totals over all epochs are
    published as ``{totals}/published/epoch=<id>``.
    """
    root, sums_root = f"{cleaned_output}/rows", f"{totals}/sums"
    schema = T.StructType(FACT_SCHEMA.fields + [T.StructField(EPOCH, T.LongType())])

    def publish_totals(batch: DataFrame, epoch_id: int) -> None:
        bs = batch.sparkSession
        found = {r[0]: _files_mark(bs, _epoch_dir(root, r[0])) for r in batch.select(EPOCH).distinct().collect()}
        summed = _summed_files(bs, sums_root)
        changed = {epoch: mark for epoch, mark in found.items() if summed.get(epoch) != mark}
        if changed:
            rows = bs.read.schema(schema).option("basePath", root).parquet(*[_epoch_dir(root, e) for e in changed])
            marks = F.create_map(*[F.lit(v) for pair in changed.items() for v in pair])
            sums = epoch_sums(rows).withColumn(FILES, marks[F.col(EPOCH)])
            (
                sums.repartition(EPOCH).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(sums_root)
            )
        if not warehouse.path_exists(bs, sums_root):
            return
        kept = bs.read.schema(SUMS_SCHEMA).parquet(sums_root).groupBy("category").agg(
            F.sum("transaction_count").alias("transaction_count"),
            *[F.sum(name).cast(TOTAL).alias(name) for name in SUMMED],
        )
        whole = kept.agg(F.sum("total_volume").cast(TOTAL).alias("__whole"))
        out = kept.crossJoin(F.broadcast(whole)).select(
            "category",
            "transaction_count",
            "total_volume",
            money_average(F.col("total_volume"), F.col("transaction_count")).alias("avg_transaction"),
            "total_fees",
            "net_volume",
            money_share_pct(F.col("total_volume"), F.col("__whole")).alias("volume_pct"),
        )
        out.coalesce(1).write.mode("overwrite").parquet(_epoch_dir(f"{totals}/published", epoch_id))

    query = (
        # Files of an epoch written again are gone; its folder is read whole above.
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("ignoreMissingFiles", True)
        .parquet(root)
        .writeStream.foreachBatch(publish_totals)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def epoch_sums(rows: DataFrame) -> DataFrame:
    """The category sums of each epoch in ``rows``."""
    return rows.groupBy(EPOCH, "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        *[F.sum(amount).cast(TOTAL).alias(name) for name, amount in SUMMED.items()],
    )


def _files_mark(spark: SparkSession, folder: str) -> str:
    """A short text that changes when ``folder`` gets other files; files written again have new names."""
    fs, path = publish.file_system(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


def _summed_files(spark: SparkSession, sums_root: str) -> dict[int, str]:
    """The mark of the files that each epoch's sums were computed from."""
    if not warehouse.path_exists(spark, sums_root):
        return {}
    schema = T.StructType([T.StructField(FILES, T.StringType()), T.StructField(EPOCH, T.LongType())])
    return {r[EPOCH]: r[FILES] for r in spark.read.schema(schema).parquet(sums_root).distinct().collect()}


#: The summed columns of the totals, and what each sums.
SUMMED = {"total_volume": "amount", "total_fees": "fee_amount", "net_volume": "net_amount"}

SUMS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        *[T.StructField(name, TOTAL) for name in SUMMED],
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("total_volume", TOTAL),
        T.StructField("avg_transaction", TOTAL),
        T.StructField("total_fees", TOTAL),
        T.StructField("net_volume", TOTAL),
        T.StructField("volume_pct", TOTAL),
        T.StructField(EPOCH, T.LongType()),
    ]
)


def latest_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The most recently published category totals."""
    root = f"{totals}/published"
    df = spark.read.schema(TOTALS_SCHEMA).option("basePath", root).parquet(root)
    latest = df.agg(F.max(EPOCH).alias("__latest"))
    return (
        df.join(F.broadcast(latest), F.col(EPOCH) == F.col("__latest"))
        .drop(EPOCH, "__latest")
        .orderBy(F.col("total_volume").desc(), F.col("category").asc_nulls_first())
    )


# Data-quality monitor ------------------------------------------------------------------


def stream_raw_quality(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Keep per-run-date quality counts up to date as raw lines land.

    The place, id and flags of each landed line are kept in ``{output}/landed``, partitioned by run date and epoch.
    After each micro-batch the profile of every run date it touched is recomputed
    from all lines of that date landed so far (a partition-pruned read) and
    published as ``{output}/profile/epoch=<id>``; a date's newest row is its profile.
    """
    landed_root = f"{output}/landed"
    profile_root = f"{output}/profile"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        bs = batch.sparkSession
        (
            quality.line_flags(batch)
            .withColumn(EPOCH, F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_date", EPOCH)
            .parquet(landed_root)
        )
        touched = [r[0] for r in batch.select("batch_date").distinct().collect()]
        if not touched:
            return
        flags = quality.line_flags(batch).schema
        landed = (
            bs.read.schema(T.StructType([*flags.fields, T.StructField(EPOCH, T.LongType())]))
            .option("basePath", landed_root)
            .parquet(landed_root)
            .where(F.col("batch_date").isin(touched) & (F.col(EPOCH) <= epoch_id))
            .select(*flags.names)
        )
        quality.profile_of_flags(landed).write.mode("overwrite").parquet(
            _epoch_dir(profile_root, epoch_id)
        )

    query = (
        file_stream(spark, source, RAW_LINE_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def latest_quality_profile(spark: SparkSession, output: str) -> DataFrame:
    """The newest published profile row of every run date."""
    root = f"{output}/profile"
    df = spark.read.option("basePath", root).parquet(root)
    newest = df.groupBy("batch_date").agg(F.max(EPOCH).alias(EPOCH))
    return df.join(newest, ["batch_date", EPOCH]).drop(EPOCH)


# Loading --------------------------------------------------------------------------------


def stream_upsert_fact(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Upsert staged rows into the fact table micro-batch by micro-batch.

    Within a micro-batch the row with the largest ``stage_seq`` per id wins; a later
    micro-batch replaces what an earlier one wrote. The upsert is idempotent, so a
    micro-batch applied twice after a failure leaves the same table.
    """

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        warehouse.upsert_rows(batch.sparkSession, table, batch, order=("stage_seq",))

    query = (
        file_stream(spark, source, STAGED_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


# Landing files ------------------------------------------------------------------------


def stream_landing_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    wait: bool = True,
) -> StreamingQuery:
    """Parse landed CSV files continuously, quarantining rejected files and lines.

    Each source file holds the lines of whole landed CSV files, so every landed file
    is parsed once, whole, with its own header. Accepted rows and rejected lines are
    written together per epoch to ``{output}/lines``; ``reason`` is null for an
    accepted row.
    """
    root = f"{output}/lines"

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        landing.classify_lines(batch).write.mode("overwrite").parquet(_epoch_dir(root, epoch_id))

    query = (
        file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return _run(query, wait)


def ingested_lines(spark: SparkSession, output: str) -> DataFrame:
    root = f"{output}/lines"
    return spark.read.option("basePath", root).parquet(root).drop(EPOCH)


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """Typed raw rows :func:`stream_landing_ingest` has accepted so far."""
    return landing.accepted_rows(ingested_lines(spark, output))


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines :func:`stream_landing_ingest` has rejected so far, with the reason."""
    return landing.rejected_lines(ingested_lines(spark, output))
