"""Ready-made queries over the stored tables below a root folder.

Each function takes a Spark session and the folder holding the tables
(``txn_raw``, ``landing_lines``, ``txn_staged``, ``fact_txn`` as Parquet) and
returns a lazy DataFrame. Parameters have the defaults of :mod:`ledgerflow.settings`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import settings
from ledgerflow.operators import (
    cleaning,
    faults,
    normalization,
    quality,
    reports,
    scoring,
    sketches,
)
from ledgerflow.plans import bucketed, jobs, sql_reports, warehouse
from ledgerflow import schema
from ledgerflow.session import work_path
from ledgerflow.sources import landing
from ledgerflow.sources.tables import fact_rows, landing_lines, raw_lines, staged_rows

# Run time stamped on cleaned rows when the caller gives none, so reruns agree.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


# Cleaning steps over the raw lines -------------------------------------------------


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_keep_first(raw_lines(spark, root))


def dedupe_any(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_any(raw_lines(spark, root))


def latest_row_per_id(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.latest_row_per_id(raw_lines(spark, root))


def remove_invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.remove_invalid_amounts(raw_lines(spark, root))


def impute_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.impute_missing_values(raw_lines(spark, root))


def standardize_formats(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.standardize_formats(raw_lines(spark, root))


def filter_completed(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_completed(raw_lines(spark, root))


def enrich_transactions(
    spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    return cleaning.enrich_transactions(raw_lines(spark, root), run_ts=run_ts)


def cleaned_transactions(
    spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """All raw lines cleaned to one fact row per id (no files written)."""
    return cleaning.clean_transactions(raw_lines(spark, root), run_ts=run_ts)


def conform_to_fact(spark: SparkSession, root: str) -> DataFrame:
    return schema.conform_to_fact(staged_rows(spark, root))


# Lookup tables of raw texts ----------------------------------------------------------


def merchant_name_normalization(spark: SparkSession, root: str) -> DataFrame:
    return normalization.merchant_name_normalization(raw_lines(spark, root))


def category_normalization(spark: SparkSession, root: str) -> DataFrame:
    return normalization.category_normalization(raw_lines(spark, root))


def title_case_divergence(spark: SparkSession, root: str) -> DataFrame:
    return normalization.title_case_divergence(raw_lines(spark, root))


# Reports over the fact table -----------------------------------------------------------


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_summary(fact_rows(spark, root))


def daily_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_category_summary(fact_rows(spark, root))


def monthly_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_category_summary(fact_rows(spark, root))


def merchant_performance(
    spark: SparkSession, root: str, top_n: int = settings.TOP_MERCHANTS
) -> DataFrame:
    return reports.merchant_performance(fact_rows(spark, root), top_n)


def risk_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_report(fact_rows(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.executive_kpis(fact_rows(spark, root))


def fact_table_query(
    spark: SparkSession,
    root: str,
    sql: str = sql_reports.ACCOUNT_STATEMENT,
    args: Mapping[str, Any] = sql_reports.STATEMENT_QUARTER,
) -> DataFrame:
    """A report given as SQL text with named parameters; by default a quarter's account statement."""
    return sql_reports.query_fact_table(fact_rows(spark, root), sql, args)


def fact_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.fact_partition_stats(fact_rows(spark, root))


def currency_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.currency_summary(fact_rows(spark, root))


# Reports straight from raw lines ---------------------------------------------------------


def raw_category_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_summary(cleaned_transactions(spark, root))


def late_line_impact(spark: SparkSession, root: str) -> DataFrame:
    """The daily category summary as published and as it reads once late lines are in."""
    return reports.late_line_impact(cleaning.clean_transactions(raw_lines(spark, root), DEFAULT_RUN_TS, also=["batch_date"]))


def raw_merchant_performance(
    spark: SparkSession, root: str, top_n: int = settings.TOP_MERCHANTS
) -> DataFrame:
    return reports.merchant_performance(cleaned_transactions(spark, root), top_n)


def raw_risk_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.large_transactions(cleaned_transactions(spark, root))


# Data-quality checks -------------------------------------------------------------------


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    return quality.stage_funnel(raw_lines(spark, root))


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_quality_profile(raw_lines(spark, root))


def id_revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.id_revision_summary(raw_lines(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_duplicates(raw_lines(spark, root))


def staged_batch_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.staged_batch_check(staged_rows(spark, root), fact_rows(spark, root))


def fact_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_key_audit(fact_rows(spark, root))


def fact_width_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_width_violations(staged_rows(spark, root))


def fact_raw_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.fact_raw_reconciliation(fact_rows(spark, root), raw_lines(spark, root))


def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row that cleaning drops, with the step that drops it."""
    return quality.cleaning_rejects(raw_lines(spark, root))


def load_preview(spark: SparkSession, root: str) -> DataFrame:
    """What loading all staged rows would change in the fact table."""
    return quality.load_preview(fact_rows(spark, root), staged_rows(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(raw_lines(spark, root))


# Estimates ---------------------------------------------------------------------------------


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_ids(raw_lines(spark, root))


def approx_merchant_heavy_hitters(
    spark: SparkSession, root: str, share: float = 0.01
) -> DataFrame:
    return sketches.merchant_heavy_hitters(cleaned_transactions(spark, root), share)


def reconcile_staged_to_fact(spark: SparkSession, root: str) -> DataFrame:
    """Check the table read back after loading (``fact_loaded``) against the staged rows."""
    loaded = spark.read.parquet(f"{root}/fact_loaded.parquet")
    return quality.reconcile_staged_to_fact(staged_rows(spark, root), loaded)


def account_velocity(spark: SparkSession, root: str) -> DataFrame:
    return reports.account_velocity(fact_rows(spark, root))


# Landed CSV files ------------------------------------------------------------------------


def landing_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all landed lines into a raw table and a quarantine; return the raw table."""
    result = jobs.landing_ingest_job(spark, landing_lines(spark, root), work_path(spark, "landing"))
    return jobs.read_ingested(spark, result)[0]


def landing_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_bad_lines(landing_lines(spark, root))


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    return landing.validate_headers(landing_lines(spark, root))


def csv_scan(spark: SparkSession, root: str, file_name: str | None = None) -> DataFrame:
    """One landed file; by default the first file name in sort order."""
    lines = landing_lines(spark, root)
    if file_name is None:
        file_name = lines.agg(F.min("file_name")).first()[0]
    return landing.csv_scan(lines, file_name)


def run_date_scan(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Every landed file of one run date; by default the latest run date."""
    lines = landing_lines(spark, root)
    if run_date is None:
        run_date = lines.agg(F.max("batch_date")).first()[0]
    return landing.run_date_scan(lines, run_date)


# Maintenance and testing aids ---------------------------------------------------------------


def inject_faults(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return faults.inject_faults(fact_rows(spark, root), seed=seed)


def suspicious_transaction_scoring(spark: SparkSession, root: str) -> DataFrame:
    return scoring.suspicious_transaction_scoring(fact_rows(spark, root))


# Jobs that write their outputs below the cluster's shared folder ----------------------------


def clean_transactions(
    spark: SparkSession,
    root: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    staged_path: str | None = None,
) -> DataFrame:
    """Clean all raw lines, stage them as CSV, and return the staged rows read back."""
    staged_path = staged_path or f"{work_path(spark, 'staged')}/txn_clean"
    jobs.clean_transactions_job(spark, raw_lines(spark, root), staged_path, run_ts)
    return jobs.read_staged_csv(spark, staged_path)


def daily_batch_job(
    spark: SparkSession,
    root: str,
    run_date: dt.date | None = None,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    output_root: str | None = None,
) -> DataFrame:
    """Clean one run date (by default the latest) into its folder; return the written rows."""
    raw = raw_lines(spark, root)
    if run_date is None:
        run_date = raw.agg(F.max("batch_date")).first()[0]
    output_root = output_root or work_path(spark, "processed")
    result = jobs.daily_batch_job(spark, raw, run_date, output_root, run_ts)
    return jobs.read_run_output(spark, result.path)


def report_job(
    spark: SparkSession,
    root: str,
    run_date: dt.date | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Write the three dated report files; return one row per file written."""
    report_dir = report_dir or work_path(spark, "reports")
    result = jobs.report_job(spark, fact_rows(spark, root), report_dir, run_date)
    return spark.createDataFrame(result.files, jobs.REPORT_LIST_SCHEMA)


def clean_landed_csv(
    spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, output: str | None = None
) -> DataFrame:
    """Read and clean all landed CSV lines, stage them as CSV, and return the staged rows read back."""
    output = output or work_path(spark, "landed")
    result = jobs.clean_landed_csv(spark, landing_lines(spark, root), f"{output}/ingested", f"{output}/txn_clean", run_ts)
    return jobs.read_staged_csv(spark, result.path)


def rebuild_fact_from_raw(
    spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS, table: str | None = None
) -> DataFrame:
    """Build a fact table from all raw run dates, and return its rows."""
    table = table or f"{work_path(spark, 'rebuild')}/fact_txn"
    jobs.rebuild_fact_from_raw(spark, table, raw_lines(spark, root), run_ts)
    return warehouse.read_fact_table(spark, table)


def bucketed_fact_rewrite(
    spark: SparkSession, root: str, buckets: int = bucketed.BUCKETS, name: str = "fact_transactions_by_id"
) -> DataFrame:
    """Rewrite the fact table in buckets by transaction id; return its rows with their bucket."""
    bucketed.bucketed_rewrite(spark, fact_rows(spark, root), name, work_path(spark, "bucketed"), buckets)
    return bucketed.with_buckets(spark.table(name), buckets)


def transaction_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every version of each transaction as a table, and return it."""
    return jobs.write_history(spark, raw_lines(spark, root), path or f"{work_path(spark, 'history')}/txn_history")


def summary_report_backfill(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Write the category summary report of every past run date; return the rows of all."""
    return jobs.backfill_summary_reports(spark, raw_lines(spark, root), report_dir or work_path(spark, "past_reports"))
