"""Batch jobs: each chains sources, operators and table operations into one run.

Jobs write their outputs and return small Python summaries (row counts, file
names); the rows themselves never pass through the driver. Step counts are
collected with ``Observation`` while the data is written, so counting costs no
extra pass over the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import settings
from ledgerflow.functions.dates import ISO_DATE, US_DATE
from ledgerflow.operators import cleaning, history, reports
from ledgerflow.plans import publish, warehouse
from ledgerflow.schema import FACT_SCHEMA, PARTITION_COLUMNS

KEY = "transaction_id"
CSV_NULL = r"\N"
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_ROWS_PER_FILE = 1_000_000  # a file with line breaks inside fields is read by one task


def _as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# Cleaning ------------------------------------------------------------------------------


def observed_clean(
    raw: DataFrame, run_ts: dt.datetime | str | None = None, date_formats: Sequence[str] = (ISO_DATE,)
) -> tuple[DataFrame, dict[str, Observation]]:
    """The cleaned rows plus observations that count the rows after each step.

    The counts are filled in when the returned frame is written.
    """
    obs = {name: Observation(name) for name in ("read", "dedupe", "amount", "cleaned")}
    one = F.count(F.lit(1))
    read = raw.observe(obs["read"], one.alias("rows"))
    deduped = cleaning.dedupe_keep_first(read).observe(obs["dedupe"], one.alias("rows"))
    positive = cleaning.remove_invalid_amounts(deduped).observe(obs["amount"], one.alias("rows"))
    steps = cleaning.filter_completed(
        cleaning.standardize_formats(cleaning.impute_missing_values(positive), date_formats=date_formats),
        normalized=True,
    )
    enriched = cleaning.enrich_transactions(steps, run_ts=run_ts)
    cleaned = cleaning.conform_to_fact(enriched).observe(
        obs["cleaned"],
        one.alias("rows"),
        F.count_if(F.col("is_large_transaction") == 1).alias("large"),
    )
    return cleaned, obs


def step_counts(obs: dict[str, Observation]) -> dict[str, int]:
    """Row counts after each cleaning step, once the observed frame has been written."""
    cleaned = obs["cleaned"].get
    return {
        "rows_read": obs["read"].get["rows"],
        "after_dedupe": obs["dedupe"].get["rows"],
        "after_amount": obs["amount"].get["rows"],
        "after_status": cleaned["rows"],
        "large_count": cleaned["large"],
    }


def csv_writer(df: DataFrame):
    """A CSV writer with a header that keeps outer whitespace of text values."""
    return (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def csv_reader(spark: SparkSession, schema: T.StructType):
    """A reader of what :func:`csv_writer` wrote."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("enforceSchema", False)


def write_staged_csv(df: DataFrame, path: str) -> None:
    """Write cleaned rows as CSV with a header, replacing what ``path`` held.

    :func:`read_staged_csv` gets equal rows back. A null is written as :data:`CSV_NULL`, and
    text that begins with a backslash gets a second one in front, so no text is taken for a
    null. Text with line breaks is quoted, and times keep their microseconds.
    """
    backslashed = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in _text_columns(df)}
    (
        csv_writer(df.withColumns(backslashed)).option("nullValue", CSV_NULL).option("timestampFormat", CSV_TIMESTAMP)
        .option("quoteAll", True).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)
    )


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned rows written by :func:`write_staged_csv` back with the fact types."""
    staged = (
        spark.read.schema(FACT_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("nullValue", CSV_NULL)
        .option("timestampFormat", CSV_TIMESTAMP)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )
    return staged.withColumns({c: F.when(F.col(c).startswith("\\"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in _text_columns(staged)})


@dataclass
class CleanResult:
    path: str
    counts: dict[str, int] = field(default_factory=dict)


def clean_transactions_job(
    spark: SparkSession, raw: DataFrame, staged_path: str, run_ts: dt.datetime | str | None = None,
    date_formats: Sequence[str] = (ISO_DATE,),
) -> CleanResult:
    """Clean all raw lines and stage them as a CSV file set, reporting step counts."""
    cleaned, obs = observed_clean(raw, run_ts, date_formats)
    write_staged_csv(cleaned, staged_path)
    return CleanResult(staged_path, step_counts(obs))


@dataclass
class IngestResult:
    raw_path: str
    quarantine_path: str
    counts: dict[str, int] = field(default_factory=dict)


def landing_ingest_job(spark: SparkSession, lines: DataFrame, output: str) -> IngestResult:
    """Parse landed CSV lines into the raw table and quarantine what is rejected.

    Headers are validated per file; accepted rows and rejected lines come from one
    parse and are written in one pass, partitioned by outcome, replacing what the
    output held, so a rerun gives the same rows. ``{output}/outcome=accepted`` is
    the raw table and ``{output}/outcome=rejected`` the quarantine (with reasons).
    """
    from ledgerflow.sources import landing

    seen = Observation("landing")
    classified = landing.classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    observed = classified.observe(
        seen,
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    observed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(output)
    return IngestResult(
        f"{output}/outcome=accepted", f"{output}/outcome=rejected", dict(seen.get)
    )


def read_ingested(spark: SparkSession, result: IngestResult) -> tuple[DataFrame, DataFrame]:
    """The accepted raw rows and the quarantined lines an ingest wrote."""
    from ledgerflow.sources import landing

    def read(path: str) -> DataFrame:
        if not warehouse.path_exists(spark, path):
            no_lines = "file_name string, batch_date date, line_no bigint, line string"
            return landing.classify_lines(spark.createDataFrame([], no_lines))
        return spark.read.parquet(path)

    raw = landing.accepted_rows(read(result.raw_path))
    return raw, landing.rejected_lines(read(result.quarantine_path))


def clean_landed_csv(
    spark: SparkSession, lines: DataFrame, output: str, staged_path: str, run_ts: dt.datetime | str | None = None,
    date_formats: Sequence[str] = (ISO_DATE, US_DATE),
) -> CleanResult:
    """From landed CSV lines straight to staged rows, one per transaction id.

    Every file is read by its own header and rejected lines are quarantined below
    ``output``, see :func:`landing_ingest_job`. Only accepted lines take part in cleaning,
    so a rejected one never counts as the first of its id. The counts tell the lines
    rejected and the rows left after each step.
    """
    ingested = landing_ingest_job(spark, lines, output)
    accepted, _ = read_ingested(spark, ingested)
    cleaned = clean_transactions_job(spark, accepted, staged_path, run_ts, date_formats)
    return CleanResult(staged_path, {"rejected_lines": ingested.counts["rejected"], **cleaned.counts})


def load_job(spark: SparkSession, staged_path: str, table: str) -> int:
    """Load a staged CSV file set into the fact table by upsert; returns the table's rows.

    Creates the table if absent. The staged rows are one per id already, so each
    replaces every table row with its id.
    """
    return warehouse.upsert_rows(spark, table, read_staged_csv(spark, staged_path), order=None)


# Daily batch --------------------------------------------------------------------------


def run_folder(output_root: str, run_date: dt.date | str) -> str:
    return f"{output_root.rstrip('/')}/{_as_date(run_date).isoformat()}"


def daily_batch_job(
    spark: SparkSession,
    raw: DataFrame,
    run_date: dt.date | str,
    output_root: str,
    run_ts: dt.datetime | str | None = None,
) -> CleanResult:
    """Clean one run date's raw lines into that run's folder, as partitioned Parquet.

    Only lines with ``batch_date = run_date`` are read (the filter reaches the
    scan). The run folder is replaced whole, so a rerun leaves the same contents.
    """
    run_date = _as_date(run_date)
    todays = raw.where(F.col("batch_date") == F.lit(run_date))
    cleaned, obs = observed_clean(todays, run_ts)
    path = run_folder(output_root, run_date)
    cleaned.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PARTITION_COLUMNS).parquet(path)
    counts = step_counts(obs)
    written = {"rows_read": counts["rows_read"], "rows_written": counts["after_status"]}
    return CleanResult(path, written)


def read_run_output(spark: SparkSession, path: str) -> DataFrame:
    """Rows a daily batch wrote, partition columns restored from the folder names."""
    return warehouse.read_fact_table(spark, path)


# Loading ------------------------------------------------------------------------------


def daily_load_job(
    spark: SparkSession,
    table: str,
    staged: DataFrame,
    run_date: dt.date | str,
    work: str | None = None,
) -> int:
    """Reload one run date: delete the table's rows of that date, insert the run's rows.

    The run's staged rows (``batch_date = run_date``) go through a per-run staging
    table, dropped afterwards. Returns the table's row count.
    """
    run_date = _as_date(run_date)
    run_rows = staged.where(F.col("batch_date") == F.lit(run_date))
    return warehouse.replace_date(spark, table, run_date, run_rows, work)


def upsert_run_batch(
    spark: SparkSession, table: str, staged: DataFrame, run_date: dt.date | str
) -> int:
    """Upsert one run date's staged rows, the latest ``stage_seq`` per id winning."""
    run_rows = staged.where(F.col("batch_date") == F.lit(_as_date(run_date)))
    return warehouse.upsert_rows(spark, table, run_rows, order=("stage_seq",))


def append_staged_batch(
    spark: SparkSession, table: str, staged: DataFrame, run_date: dt.date | str
) -> int:
    """Append one run date's staged rows without replacing anything."""
    run_rows = staged.where(F.col("batch_date") == F.lit(_as_date(run_date)))
    return warehouse.append_rows(spark, table, run_rows)


def apply_raw_corrections(
    spark: SparkSession, table: str, raw: DataFrame, run_ts: dt.datetime | str | None = None
) -> int:
    """Bring the loaded transactions in line with their latest raw line; returns the row count.

    Ids no longer completed are removed, corrected ones replaced, see
    :func:`ledgerflow.operators.cleaning.latest_line_changes`. Afterwards
    ``fact_raw_reconciliation`` finds nothing.
    """
    return warehouse.merge_changes(spark, table, cleaning.latest_line_changes(raw, run_ts))


def rebuild_fact_from_raw(
    spark: SparkSession, table: str, raw: DataFrame, run_ts: dt.datetime | str | None = None
) -> int:
    """Make the table anew from all raw lines, as if each run date had been cleaned and upserted in turn.

    The runs are not replayed one by one, see :func:`ledgerflow.operators.cleaning.replayed_runs`.
    Until the new table is complete, the old one stays. Returns the row count.
    """
    return warehouse.replace_table(spark, table, cleaning.replayed_runs(raw, run_ts))


PROGRESS_FOLDER = "from-"
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def read_progress(spark: SparkSession, progress_path: str) -> DataFrame:
    if not warehouse.path_exists(spark, progress_path):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).option("recursiveFileLookup", True).parquet(progress_path)


def backfill_replay(
    spark: SparkSession, table: str, staged: DataFrame, progress_path: str
) -> DataFrame:
    """Replay every staged run date in ascending order through the per-date reload.

    The result equals running :func:`daily_load_job` for each run date in turn; the
    pending run dates are applied in one pass and one publish
    (:func:`ledgerflow.plans.warehouse.replay_dates`), so each affected partition
    is rewritten once rather than once per run date. Every finished run date is
    recorded with the table's row count after it in a progress log, which changes
    together with the table; a restart applies what is not recorded. A run date staged
    late, below one already applied, cannot be replayed in order and is an error.
    Returns the log.
    """
    warehouse.create_fact_table(spark, table)
    done = {r[0] for r in read_progress(spark, progress_path).select("run_date").collect()}
    dates = {r[0] for r in staged.select("batch_date").distinct().collect()}
    pending = sorted(dates - done)
    if done and (late := [d.isoformat() for d in pending if d < max(done)]):
        raise ValueError(f"run dates staged after later ones were applied: {', '.join(late)}")

    def record(counts: dict[dt.date, int]) -> tuple[DataFrame, str]:
        now = dt.datetime.now(dt.timezone.utc)
        entries = spark.createDataFrame([(d, c, now) for d, c in sorted(counts.items())], PROGRESS_SCHEMA)
        return entries, f"{progress_path.rstrip('/')}/{PROGRESS_FOLDER}{pending[0].isoformat()}"

    warehouse.replay_dates(spark, table, staged, pending, record=record)
    return read_progress(spark, progress_path)


def daily_cloud_run(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    run_date: dt.date | str,
    output_root: str,
    run_ts: dt.datetime | str | None = None,
) -> int:
    """One run date end to end: clean its raw lines, then reload the date with them."""
    run_date = _as_date(run_date)
    batch = daily_batch_job(spark, raw, run_date, output_root, run_ts)
    cleaned = read_run_output(spark, batch.path).withColumn("batch_date", F.lit(run_date))
    return daily_load_job(spark, table, cleaned, run_date)


# Reporting ------------------------------------------------------------------------------

REPORT_FILES = {
    "summary": "transaction_summary_{run_date}.csv",
    "merchant": "merchant_performance_{run_date}.csv",
    "risk": "risk_flagging_{run_date}.csv",
}


@dataclass
class ReportResult:
    table_rows: int
    files: list[tuple[str, str, int]]
    kpis: dict


def report_job(
    spark: SparkSession,
    fact: DataFrame,
    report_dir: str,
    run_date: dt.date | str | None = None,
    top_n: int = settings.TOP_MERCHANTS,
) -> ReportResult:
    """Write the three business reports as dated CSV outputs, and compute the KPIs.

    Each report is written with a header to ``{report_dir}/{name}_{run_date}.csv``,
    replacing an older one of that name. The category summary and the merchant
    report are small and are written as one part file; the risk report grows with
    the table and is written in parallel, its part files in amount order.
    """
    run_date = _as_date(run_date) if run_date else dt.date.today()
    table_rows = fact.count()
    frames = {
        "summary": reports.category_summary(fact).coalesce(1),
        "merchant": reports.merchant_performance(fact, top_n).coalesce(1),
        "risk": reports.risk_report(fact),
    }
    files = []
    for name, df in frames.items():
        file_name = REPORT_FILES[name].format(run_date=run_date.isoformat())
        ob = Observation(f"report_{name}")
        out = df.observe(ob, F.count(F.lit(1)).alias("rows"))
        csv_writer(out).csv(f"{report_dir.rstrip('/')}/{file_name}")
        files.append((name, file_name, ob.get["rows"]))
    kpis = reports.executive_kpis(fact).first().asDict()
    return ReportResult(table_rows, files, kpis)


def backfill_summary_reports(spark: SparkSession, raw: DataFrame, report_dir: str) -> DataFrame:
    """Write the category summary of every past run date as its dated CSV output; returns all of them.

    Each has the name that :func:`report_job` gives it and replaces an older one. All are
    written first and then moved into place together, so a rerun gives the same files.
    """
    publish.recover(spark, report_dir)
    folder = publish.new_folder(report_dir)
    found = history.summary_by_run_date(raw)
    named = found.withColumn("report_date", F.col("batch_date")).repartition("report_date").sortWithinPartitions("report_date", F.desc("total_volume"), "category")
    csv_writer(named).partitionBy("report_date").csv(f"{folder}/new")
    changes = [
        (f"{folder}/new/{name}", f"{report_dir.rstrip('/')}/{REPORT_FILES['summary'].format(run_date=name.partition('=')[2])}")
        for name in publish.subfolders(spark, f"{folder}/new")
    ]
    publish.publish(spark, folder, changes)
    if not changes:
        return found
    schema = T.StructType([f for f in found.schema])
    return csv_reader(spark, schema).csv([target for _, target in changes])


def write_history(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write every version of each transaction to ``path``, sorted by id within files; returns the table."""
    versions = history.transaction_history(raw).sortWithinPartitions(KEY, "valid_from")
    versions.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REPORT_LIST_SCHEMA = "report string, file_name string, row_count bigint"


@dataclass
class EndToEndResult:
    counts: dict[str, int]
    reports: ReportResult


def end_to_end_run(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    staged_path: str,
    report_dir: str,
    run_ts: dt.datetime | str | None = None,
    run_date: dt.date | str | None = None,
) -> EndToEndResult:
    """Clean all raw lines, upsert them into the fact table, then write the reports.

    Each cleaned row replaces every table row with its id (null-safe); other rows
    stay. Reports and KPIs are computed on the resulting table.
    """
    cleaned = clean_transactions_job(spark, raw, staged_path, run_ts)
    staged = read_staged_csv(spark, staged_path)
    table_rows = warehouse.upsert_rows(spark, table, staged, order=None)
    written = report_job(spark, warehouse.read_fact_table(spark, table), report_dir, run_date)
    counts = {
        "raw_rows": cleaned.counts["rows_read"],
        "cleaned_rows": cleaned.counts["after_status"],
        "table_rows": table_rows,
    }
    return EndToEndResult(counts, written)
