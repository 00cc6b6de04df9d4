"""Table operations on the fact table: create, upsert, reload a date, append, rewrite.

The fact table is a Parquet dataset partitioned by ``transaction_year`` and
``transaction_month``. Plain Parquet supports neither MERGE nor DELETE, and a path
cannot be overwritten while it is being read, so every change follows one pattern:

1. the incoming rows are conformed and written to a per-run staging folder;
2. the affected partitions are found (from the staged rows and from the table, by
   a join on the key or a pushed-down date filter) and only those are scanned;
3. their new content is written in full beside the table;
4. the new partitions replace the old ones all or none, see
   :mod:`ledgerflow.plans.publish`.

A failure at any point leaves the table as it was, and after a hard stop the next
change first undoes what was left open, so a run can always be repeated. Staging
folders live below the cluster's shared folder and are removed by the run that made
them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import keep_one_per_key
from ledgerflow.plans.publish import new_folder, path_exists, publish, recover, remove_own_folder, require_finished, subfolders
from ledgerflow.schema import FACT_COLUMNS, FACT_SCHEMA, PARTITION_COLUMNS, conform_to_fact, empty_names_to_null
from ledgerflow.session import work_path

KEY = "transaction_id"
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple


def create_fact_table(spark: SparkSession, path: str) -> bool:
    """Create an empty fact table at ``path`` unless one exists; True when created.

    Undoes a change of an existing table that a stopped job left half done.
    """
    if path_exists(spark, path):
        recover(spark, path)
        return False
    empty = spark.createDataFrame([], FACT_SCHEMA)
    empty.write.mode("errorifexists").partitionBy(*PARTITION_COLUMNS).parquet(path)
    return True


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The fact table's rows in table column order; an error while a change of it is unfinished."""
    require_finished(spark, path)
    df = spark.read.schema(FACT_SCHEMA).option("basePath", path).parquet(path)
    return df.select(*FACT_COLUMNS)


def _partition_filter(parts: Iterable[Partition]) -> Column:
    """True for rows stored in one of ``parts``; references only partition columns.

    Written as one IN list (plus a test for the null partition) so the predicate
    stays flat however many partitions are affected, and Spark prunes on it.
    """
    parts = list(parts)
    keyed = [p for p in parts if None not in p]
    cond = F.lit(False)
    if keyed:
        pair = F.struct(F.col("transaction_year").alias("y"), F.col("transaction_month").alias("m"))
        cond = pair.isin(
            *[
                F.struct(F.lit(y).cast("int").alias("y"), F.lit(m).cast("int").alias("m"))
                for y, m in keyed
            ]
        )
    for year, month in (p for p in parts if None in p):
        cond = cond | (
            F.col("transaction_year").eqNullSafe(F.lit(year).cast("int"))
            & F.col("transaction_month").eqNullSafe(F.lit(month).cast("int"))
        )
    return cond


def _partitions(df: DataFrame) -> set[Partition]:
    """Distinct (year, month) pairs of ``df``; at most one per month, so safe to collect."""
    return {(r[0], r[1]) for r in df.select(*PARTITION_COLUMNS).distinct().collect()}


def _partition_dir(table: str, part: Partition) -> str:
    names = [DEFAULT_PARTITION if v is None else str(v) for v in part]
    return f"{table}/transaction_year={names[0]}/transaction_month={names[1]}"


CLUSTER_ORDER = [*PARTITION_COLUMNS, "category", "date", KEY]
ROWS_PER_FILE = 1_000_000  # one task sorts the rows of a file, about 250 MB in memory
APPEND_SLICES = 200  # up to so many, Spark shuffles rows without holding them in memory


def _stage(df: DataFrame, path: str) -> tuple[DataFrame, set[Partition], int]:
    """Write ``df`` to a staging folder; return it read back, its partitions and rows.

    The partitions and the row count are gathered while the rows are written (an
    observed ``collect_set``, at most one entry per month), so they cost no extra pass.
    Staged rows are read once and whole, so they are not laid out by month: that would
    sort all rows of a task in memory and write a file for each of its months.
    """
    spark = df.sparkSession
    seen = Observation("staged_partitions")
    observed = df.observe(
        seen,
        F.collect_set(F.struct(*[F.col(c) for c in PARTITION_COLUMNS])).alias("parts"),
        F.count(F.lit(1)).alias("rows"),
    )
    observed.write.mode("overwrite").parquet(path)
    metrics = seen.get
    parts = {(p[0], p[1]) for p in metrics["parts"]}
    return read_fact_table(spark, path), parts, metrics["rows"]


def clustered(df: DataFrame, rows: int, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows range-partitioned and sorted on (year, month, category, date, id).

    Each task then writes about ``rows_per_file`` rows into one run of partitions,
    grouped by category and sorted by date, so files are few, evenly sized and
    skippable by date; the id in the range key splits even a single hot date.
    """
    slices = max(1, -(-rows // rows_per_file))
    return df.repartitionByRange(slices, *CLUSTER_ORDER).sortWithinPartitions(*CLUSTER_ORDER)


def publish_partitions(
    spark: SparkSession, table: str, content: DataFrame, affected: set[Partition], work: str,
    also: Sequence[tuple[DataFrame, str]] = (), rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Replace the ``affected`` partitions of ``table`` with ``content``, all or none.

    ``content`` must hold the complete new rows of every affected partition; those it
    leaves empty go. ``also`` names small frames that belong to the same change, each
    with the folder it is to appear as.
    """
    staged, filled, rows = _stage(content, f"{work}/content")
    folder = new_folder(table)
    clustered(staged, rows, rows_per_file).write.partitionBy(*PARTITION_COLUMNS).parquet(f"{folder}/new")
    changes = [
        (_partition_dir(f"{folder}/new", part) if part in filled else None, _partition_dir(table, part))
        for part in sorted(affected | filled, key=str)
    ]
    for i, (frame, target) in enumerate(also):
        frame.coalesce(1).write.parquet(f"{folder}/also/{i}")
        changes.append((f"{folder}/also/{i}", target))
    publish(spark, folder, changes)


def table_row_count(spark: SparkSession, table: str) -> int:
    return read_fact_table(spark, table).count()


def upsert_rows(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    order: Sequence[str] | None = ("stage_seq",),
    work: str | None = None,
) -> int:
    """Upsert ``batch`` into the fact table by transaction id; returns the table's row count.

    The batch is reduced to its last row per id by ``order`` (null ids forming one
    id; pass None when ids are already unique). Every table row whose id equals a
    batch id, compared null-safe, is replaced by the batch row; all other rows stay,
    repeated rows included. Applying the same batch again changes nothing.
    """
    create_fact_table(spark, table)
    work = work or work_path(spark, "upsert")
    try:
        reduced = keep_one_per_key(batch, KEY, list(order), last=True) if order else batch
        batch_rows = conform_to_fact(empty_names_to_null(reduced), blank_as_null=False)
        rows, batch_parts, _ = _stage(batch_rows, f"{work}/batch")
        return _replace_ids(spark, table, rows.select(KEY), rows, batch_parts, work)
    finally:
        remove_own_folder(spark, work)


def _replace_ids(
    spark: SparkSession, table: str, ids: DataFrame, rows: DataFrame, row_parts: set[Partition], work: str
) -> int:
    """Take all rows of ``ids`` (null-safe) out of the table and put ``rows`` in, in one publish."""
    keys = ids.select(F.col(KEY).alias("__key"))
    current = read_fact_table(spark, table)
    matches = F.col(KEY).eqNullSafe(F.col("__key"))
    affected = row_parts | _partitions(current.join(keys, matches, "left_semi"))
    kept = current.where(_partition_filter(affected)).join(keys, matches, "left_anti")
    publish_partitions(spark, table, kept.unionByName(rows), affected, work)
    return table_row_count(spark, table)


def merge_changes(spark: SparkSession, table: str, changes: DataFrame, work: str | None = None) -> int:
    """Replace or remove stored ids in one publish; returns the table's row count.

    ``changes`` has one row per id: the fact columns and a flag ``removed``. All table rows
    of a changed id go; unless it is removed, its one new row takes their place. Ids that
    the table lacks are not added, and rows of other ids, null ones included, stay as they
    are. Merging the same changes again changes nothing.
    """
    create_fact_table(spark, table)
    work = work or work_path(spark, "merge")
    try:
        stored = read_fact_table(spark, table).select(F.col(KEY).alias("__stored"))
        known = changes.join(stored, F.col(KEY) == F.col("__stored"), "left_semi")
        staged = _stage_with(known, f"{work}/changes", ["removed"])
        rows = staged.where(~F.col("removed")).drop("removed")
        return _replace_ids(spark, table, staged.select(KEY), rows, _partitions(rows), work)
    finally:
        remove_own_folder(spark, work)


def repair_keys(spark: SparkSession, table: str, work: str | None = None) -> tuple[int, DataFrame]:
    """Leave one row per transaction id where the stored rows tell which one is right.

    Of an id stored more than once, the rows of the last load (greatest ``processed_at``)
    stay, equal ones once. Rows of that load that differ all stay: such ids are unresolved.
    Null ids are never judged. Returns the table's row count and the unresolved ids. Only
    the repeated ids are compared, and only months that hold them are written.
    """
    create_fact_table(spark, table)
    work = work or work_path(spark, "repair")
    try:
        current = read_fact_table(spark, table)
        repeated = current.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("__key")).agg(
            F.count(F.lit(1)).alias("__rows"), F.max("processed_at").alias("__last")
        ).where(F.col("__rows") > 1)
        same_id = F.col(KEY) == F.col("__key")
        kept = _stage_with(current.join(repeated, same_id).where(F.col("processed_at") == F.col("__last")).select(*FACT_COLUMNS).distinct(), f"{work}/kept", [])
        keys = kept.select(F.col(KEY).alias("__key")).distinct()
        affected = _partitions(current.join(keys, same_id, "left_semi"))
        if affected:
            others = current.where(_partition_filter(affected)).join(keys, same_id, "left_anti")
            publish_partitions(spark, table, others.unionByName(kept), affected, work)
        after = read_fact_table(spark, table)
        unresolved = after.where(F.col(KEY).isNotNull()).groupBy(KEY).count().where(F.col("count") > 1).select(KEY)
        return after.count(), unresolved
    finally:
        remove_own_folder(spark, work)


def replace_table(spark: SparkSession, table: str, rows: DataFrame, work: str | None = None) -> int:
    """Make ``rows`` the table's whole content, or leave it as it was; returns the row count."""
    create_fact_table(spark, table)
    work = work or work_path(spark, "replace")
    try:
        publish_partitions(spark, table, conform_to_fact(rows, blank_as_null=False), _stored_partitions(spark, table), work)
        return table_row_count(spark, table)
    finally:
        remove_own_folder(spark, work)


def replace_date(
    spark: SparkSession,
    table: str,
    run_date: dt.date,
    batch: DataFrame,
    work: str | None = None,
) -> int:
    """Delete the table's rows dated ``run_date`` and insert every batch row.

    Rows with a null date stay. Batch rows dated other days, and repeated ids, are
    inserted as they are. An empty batch only deletes. Returns the table's row count.
    The date filter is pushed into the Parquet scan, where row-group statistics of
    a date-sorted table skip most of the data.
    """
    create_fact_table(spark, table)
    work = work or work_path(spark, "reload")
    try:
        rows, batch_parts, _ = _stage(conform_to_fact(batch, blank_as_null=False), f"{work}/batch")
        current = read_fact_table(spark, table)
        on_date = F.col("date") == F.lit(run_date)
        affected = batch_parts | _partitions(current.where(on_date))
        kept = current.where(_partition_filter(affected)).where(
            F.col("date").isNull() | ~on_date
        )
        publish_partitions(spark, table, kept.unionByName(rows), affected, work)
        return table_row_count(spark, table)
    finally:
        remove_own_folder(spark, work)


def append_rows(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Append ``batch`` to the table's year and month partitions, replacing nothing.

    Rows of a month and category are brought together, and large groups are split, so that
    files are few and one task does not sort all it has read.
    """
    create_fact_table(spark, table)
    rows = (
        conform_to_fact(batch, blank_as_null=False)
        .hint("rebalance", APPEND_SLICES, *PARTITION_COLUMNS, "category")
        .sortWithinPartitions(*CLUSTER_ORDER)
    )
    rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(table)
    return table_row_count(spark, table)


def _stored_partitions(spark: SparkSession, table: str) -> set[Partition]:
    """The (year, month) folders that the table has, empty ones included."""
    value = lambda name: None if name.endswith(DEFAULT_PARTITION) else int(name.partition("=")[2])
    return {
        (value(year), value(month))
        for year in subfolders(spark, table) if "=" in year
        for month in subfolders(spark, f"{table}/{year}") if "=" in month
    }


def clustered_rewrite(
    spark: SparkSession,
    table: str,
    work: str | None = None,
    target_rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Rewrite the table clustered by category and sorted by date within each partition.

    The rows are range-partitioned on (year, month, category, date, id), so even a
    category or a date holding a large share of the rows is split across tasks, and
    sorted within each task; each file then holds one run of categories, sorted by
    date. The rewrite is written to staging first and replaces the table only after
    it has succeeded. Returns the row count.
    """
    recover(spark, table)
    work = work or work_path(spark, "rewrite")
    try:
        publish_partitions(spark, table, read_fact_table(spark, table), _stored_partitions(spark, table), work, rows_per_file=target_rows_per_file)
        return table_row_count(spark, table)
    finally:
        remove_own_folder(spark, work)


def replay_dates(
    spark: SparkSession,
    table: str,
    staged: DataFrame,
    run_dates: list[dt.date],
    work: str | None = None,
    record: Callable[[dict[dt.date, int]], tuple[DataFrame, str]] | None = None,
) -> dict[dt.date, int]:
    """Apply :func:`replace_date` for each of ``run_dates`` in ascending order, in one publish.

    Replaying reloads one after another means: a stored row is deleted by the first
    replayed run whose date equals its date, and a row inserted by run ``j`` is
    deleted by a later run ``i > j`` whose date equals its date. So the final table
    is computed in one pass, with each row's fate read from a small table of run
    dates (one row per run, broadcast), and the affected partitions are replaced
    once instead of once per run date. Returns the table's row count after each
    run date, computed from sums per run. ``record`` may turn these counts into a small
    frame, and name a folder for it, that appears together with the table's change.
    """
    run_dates = sorted(set(run_dates))
    if not run_dates:
        return {}
    create_fact_table(spark, table)
    work = work or work_path(spark, "replay")
    try:
        runs = spark.createDataFrame(
            [(d, k) for k, d in enumerate(run_dates, 1)], "run_date date, run_no int"
        )
        # One row per run date: a bounded table, so it is broadcast.
        deleted_by = F.broadcast(
            runs.select(F.col("run_date").alias("__d"), F.col("run_no").alias("__del"))
        )
        inserted_by = F.broadcast(
            runs.select(F.col("run_date").alias("__b"), F.col("run_no").alias("__ins"))
        )
        batch = staged.join(inserted_by, F.col("batch_date") == F.col("__b")).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields], "__ins"
        )
        staged_rows = batch.join(deleted_by, F.col("date") == F.col("__d"), "left").drop("__d")
        staged_rows = _stage_with(staged_rows, f"{work}/batch", ["__ins", "__del"])
        current = read_fact_table(spark, table)
        fact_fate = current.join(deleted_by, F.col("date") == F.col("__d"), "left").drop("__d")

        # A row counts from the run that inserts it until a later run deletes it.
        steps = fact_fate.select(F.lit(0).alias("run"), F.lit(1).alias("change")).unionAll(
            fact_fate.where("__del is not null").select("__del", F.lit(-1))
        ).unionAll(staged_rows.select("__ins", F.lit(1))).unionAll(
            staged_rows.where("__del > __ins").select("__del", F.lit(-1))
        )
        change = {r[0]: r[1] for r in steps.groupBy("run").agg(F.sum("change")).collect()}
        totals = accumulate(change.get(k, 0) for k in range(len(run_dates) + 1))
        counts = dict(zip(run_dates, list(totals)[1:], strict=True))

        survivors_fact = fact_fate.where(F.col("__del").isNull()).drop("__del")
        keep_staged = F.col("__del").isNull() | (F.col("__del") <= F.col("__ins"))
        survivors_staged = staged_rows.where(keep_staged).drop("__ins", "__del")
        deleted = fact_fate.where(F.col("__del").isNotNull())
        affected = _partitions(staged_rows) | _partitions(deleted)
        content = survivors_fact.where(_partition_filter(affected)).unionByName(survivors_staged)
        publish_partitions(spark, table, content, affected, work, [record(counts)] if record else [])
        return counts
    finally:
        remove_own_folder(spark, work)


def _stage_with(df: DataFrame, path: str, extra: list[str]) -> DataFrame:
    """Stage rows that carry working columns besides the fact columns."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FACT_COLUMNS, *extra)
