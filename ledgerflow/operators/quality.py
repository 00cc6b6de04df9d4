"""Data-quality checks of raw lines, staged runs and the fact table.

All are grouped aggregates with map-side combining. Distinct counts are exact:
Spark rewrites them as a second aggregation on (group, value), which spreads a hot
group across many keys instead of one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import settings
from ledgerflow.functions.text import normalize_status
from ledgerflow.operators.cleaning import dedupe_keep_first, latest_row_per_id
from ledgerflow.schema import ARRIVAL_ORDER, FACT_COLUMNS, RAW_COLUMNS, TOTAL, empty_names_to_null

KEY = "transaction_id"


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def stage_funnel(
    raw: DataFrame, threshold: Decimal = settings.LARGE_TRANSACTION_THRESHOLD
) -> DataFrame:
    """Rows left after each cleaning step, in one row.

    rows_read; after_dedupe (first line per id, null ids as one id); after_amount
    (amount > 0); after_status (completed after normalising, i.e. the cleaned row
    count); large_count (cleaned rows with amount >= threshold). The step counts are
    one aggregate of conditional counts over the deduplicated rows.
    """
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    first = dedupe_keep_first(raw.select(KEY, "amount", "status", *ARRIVAL_ORDER))
    positive = F.col("amount") > 0
    completed = positive & (normalize_status(F.col("status")) == settings.COMPLETED_STATUS)
    steps = first.agg(
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(positive).alias("after_amount"),
        F.count_if(completed).alias("after_status"),
        F.count_if(completed & (F.col("amount") >= F.lit(threshold))).alias("large_count"),
    )
    return read.crossJoin(steps)


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row that gives no cleaned row, with the first cleaning step that drops it.

    ``reason`` is ``duplicate`` (not the first line of its id; of equal copies of a first
    line all but one), ``invalid_amount`` or ``not_completed``. The first line of each id
    comes from an aggregate, and rows find it by their place in the files, not by id: so
    an id with very many rows, such as the null one, is never gathered in one task.
    """
    place = ["batch_date", "file_name", "line_no"]
    firsts = raw.groupBy(KEY).agg(F.min(_arrival()).alias("first")).select(
        F.col(KEY).alias("__id"), *[F.col(f"first.{c}").alias(c) for c in place]
    )
    # Rows of one place are copies of a line, few at most.
    copy = F.row_number().over(Window.partitionBy(*place).orderBy(KEY))
    rows = raw.select(KEY, "amount", "status", *place).withColumn("__copy", copy)
    found = rows.join(firsts.withColumn("__first", F.lit(True)), place, "left")
    first = F.col("__first").isNotNull() & F.col("__id").eqNullSafe(F.col(KEY)) & (F.col("__copy") == 1)
    completed = F.coalesce(normalize_status(F.col("status")) == settings.COMPLETED_STATUS, F.lit(False))
    reason = (
        F.when(~first, F.lit("duplicate"))
        .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), F.lit("invalid_amount"))
        .when(~completed, F.lit("not_completed"))
    )
    return found.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("file_name", "line_no", KEY, "reason")


def load_preview(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """What an upsert of the staged rows would change, one row per staged id (null ids form one).

    ``action`` is ``insert``, ``same`` or ``update``; ``changed_columns`` names the columns,
    in table order, in which at least one replaced row differs from the latest staged one;
    ``amount_change`` is what the table's total amount gains. Nothing is written.
    """
    compared = [c for c in FACT_COLUMNS if c not in (KEY, "processed_at")]
    latest = empty_names_to_null(latest_row_per_id(staged, order=("stage_seq",))).select(
        F.struct(KEY).alias("staged_id"), F.struct(*compared).alias("new")
    )
    # As a struct, a null id equals a null id, so this stays a join on equal keys.
    stored = fact.select(F.struct(KEY).alias("stored_id"), F.struct(*compared).alias("old"))
    differs = lambda c: F.col("stored_id").isNotNull() & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    joined = latest.join(stored, F.col("staged_id") == F.col("stored_id"), "left").groupBy("staged_id").agg(
        F.count("stored_id").alias("replaced_rows"),
        F.any_value("new.amount").alias("amount"),
        F.coalesce(F.sum("old.amount"), F.lit(0)).alias("replaced_amount"),
        F.array_compact(F.array(*[F.when(F.bool_or(differs(c)), F.lit(c)) for c in compared])).alias("changed_columns"),
    )
    action = (
        F.when(F.col("replaced_rows") == 0, "insert")
        .when((F.col("replaced_rows") == 1) & (F.size("changed_columns") == 0), "same")
        .otherwise("update")
    )
    return joined.select(
        f"staged_id.{KEY}", action.alias("action"), "replaced_rows", "changed_columns",
        (F.col("amount") - F.col("replaced_amount")).cast(TOTAL).alias("amount_change"),
    )


LINE_FLAGS = {
    "null_merchant": lambda: F.col("merchant").isNull(),
    "null_category": lambda: F.col("category").isNull(),
    "null_amount": lambda: F.col("amount").isNull(),
    "nonpositive_amount": lambda: F.coalesce(F.col("amount") <= 0, F.lit(False)),
    "null_date": lambda: F.col("date").isNull(),
}


def line_flags(raw: DataFrame) -> DataFrame:
    """What the quality profile needs of each line: its place, its id and one flag per check."""
    flags = [flag().alias(name) for name, flag in LINE_FLAGS.items()]
    return raw.select(*ARRIVAL_ORDER, KEY, *flags)


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per run date: rows, distinct and null ids, repeats, null columns, bad amounts."""
    return profile_of_flags(line_flags(raw))


def profile_of_flags(flags: DataFrame) -> DataFrame:
    """The quality profile from :func:`line_flags`.

    Lines of the same file and number are copies. They are grouped first, which the
    map side combines; every count is then an aggregate of those groups.
    """
    copies = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("__c"))
    c = F.col("__c")

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, c)), F.lit(0)).cast("bigint")

    return copies.groupBy("batch_date").agg(
        F.sum(c).cast("bigint").alias("row_count"),
        F.count_distinct(KEY).alias("distinct_ids"),
        rows_where(F.col(KEY).isNull()).alias("null_ids"),
        (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("exact_repeat_rows"),
        *[rows_where(F.col(name)).alias(name) for name in LINE_FLAGS],
    ).select(
        "batch_date",
        "row_count",
        "distinct_ids",
        "null_ids",
        (F.col("row_count") - F.col("null_ids") - F.col("distinct_ids")).alias(
            "repeated_id_rows"
        ),
        "exact_repeat_rows",
        "null_merchant",
        "null_category",
        "null_amount",
        "nonpositive_amount",
        "null_date",
    )


def id_revision_summary(raw: DataFrame) -> DataFrame:
    """Ids sent again on a later run date, with their first and last status.

    The first and last line are taken with ``min_by``/``max_by`` on the arrival
    order, an aggregate rather than a window, so it combines on the map side.
    """
    status = normalize_status(F.col("status"))
    return (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count_distinct("batch_date").alias("batch_count"),
            F.count(F.lit(1)).alias("line_count"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.min_by(status, _arrival()).alias("first_status"),
            F.max_by(status, _arrival()).alias("last_status"),
        )
        .where(F.col("batch_count") >= 2)
    )


def conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Ids whose repeated lines disagree in any of the nine value columns.

    versions counts distinct nine-column tuples, nulls equal.
    """
    values = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct(values).alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )


def staged_batch_check(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per staged run date: repeats, null ids, rows dated other days, ids already loaded.

    ids_in_fact semi-joins the run's distinct ids to the fact table's ids; the join
    strategy is left to Spark's size estimates and adaptive execution.
    """
    counts = staged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(KEY).alias("distinct_ids"),
        F.count_if(F.col(KEY).isNull()).alias("null_ids"),
        F.count_if(F.col("date").isNotNull() & (F.col("date") != F.col("batch_date"))).alias(
            "other_date_rows"
        ),
        F.count_if(F.col("date").isNull()).alias("null_date_rows"),
    )
    run_ids = staged.where(F.col(KEY).isNotNull()).select("batch_date", KEY).distinct()
    fact_ids = fact.where(F.col(KEY).isNotNull()).select(KEY)
    loaded = (
        run_ids.join(fact_ids, KEY, "left_semi")
        .groupBy("batch_date")
        .agg(F.count(F.lit(1)).alias("ids_in_fact"))
    )
    return counts.join(loaded, "batch_date", "left").select(
        "batch_date",
        "row_count",
        "distinct_ids",
        (F.col("row_count") - F.col("null_ids") - F.col("distinct_ids")).alias(
            "repeated_id_rows"
        ),
        "null_ids",
        "other_date_rows",
        "null_date_rows",
        F.coalesce(F.col("ids_in_fact"), F.lit(0)).cast("bigint").alias("ids_in_fact"),
    )


def fact_key_audit(fact: DataFrame) -> DataFrame:
    """Transaction ids stored more than once (null as one value), with distinct versions."""
    full_row = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    return (
        fact.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(full_row).alias("versions"),
            F.max("processed_at").alias("latest_processed_at"),
        )
        .where(F.col("row_count") >= 2)
    )


def fact_width_violations(
    staged: DataFrame, widths: dict[str, int] | None = None
) -> DataFrame:
    """Staged values longer than the warehouse column widths, one row per value.

    Lengths count Unicode code points; nulls never violate.
    """
    widths = widths or settings.WAREHOUSE_WIDTHS
    checks = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.char_length(F.col(name)).cast("int").alias("length"),
                    F.lit(width).alias("width"),
                )
                for name, width in widths.items()
            ]
        )
    ).alias("check")
    return (
        staged.select("stage_seq", checks)
        .select("stage_seq", "check.*")
        .where(F.col("length") > F.col("width"))
    )


def fact_raw_reconciliation(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded ids whose latest raw line (in arrival order) is no longer completed.

    Both sides are aggregated by id before the join, so they arrive hash-partitioned
    on the same key and the join adds no exchange of its own.
    """
    last = (
        raw.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max_by(
                F.struct(
                    normalize_status(F.col("status")).alias("last_status"),
                    F.col("batch_date").alias("last_batch_date"),
                ),
                _arrival(),
            ).alias("last")
        )
        .select(KEY, "last.*")
        .where(
            F.col("last_status").isNull()
            | (F.col("last_status") != settings.COMPLETED_STATUS)
        )
    )
    loaded = (
        fact.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    return last.join(loaded, KEY).select(KEY, "last_status", "last_batch_date", "fact_rows")


def late_arrival_profile(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per run date: lines, lines whose ISO date is readable, late lines and the longest lag.

    A line is late when it lands ``late_after_days`` or more days after its
    transaction date; such lines change reports of days already published.
    """
    from ledgerflow.functions.dates import parse_iso_date

    lag = F.datediff(F.col("batch_date"), parse_iso_date(F.col("date")))
    return raw.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(lag).alias("dated_rows"),
        F.count_if(lag >= late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def reconcile_staged_to_fact(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per staged run date, what a finished load left out or stored with other values.

    Each id is judged by its latest staged row (largest ``stage_seq``; null ids form one
    id) and counts for that row's run date. A table row stored twice counts twice.
    """
    others = [c for c in FACT_COLUMNS if c != KEY]
    latest = latest_row_per_id(staged, order=("stage_seq",)).select(
        "batch_date",
        F.col(KEY).alias("staged_id"),
        F.struct(*[
            F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("merchant", "category") else F.col(c) for c in others
        ]).alias("staged_values"),
    )
    stored = loaded.select(KEY, F.struct(*others).alias("stored_values"), F.lit(True).alias("found"))
    joined = latest.join(stored, F.col("staged_id").eqNullSafe(F.col(KEY)), "left")
    differs = F.col("found") & ~F.col("staged_values").eqNullSafe(F.col("stored_values"))

    def counted(rows: DataFrame, **flags: Column) -> DataFrame:
        names = ("staged_ids", "missing_ids", "changed_rows")
        return rows.select("batch_date", *[flags.get(n, F.lit(0)).cast("int").alias(n) for n in names])

    marks = (
        counted(staged)
        .unionAll(counted(latest, staged_ids=F.lit(1)))
        .unionAll(counted(joined, missing_ids=F.col("found").isNull(), changed_rows=F.coalesce(differs, F.lit(False))))
    )
    return marks.groupBy("batch_date").agg(*[F.sum(c).alias(c) for c in marks.columns[1:]])
