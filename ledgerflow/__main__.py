"""Command line for the batch jobs, for use with ``spark-submit`` or ``python -m ledgerflow``.

Examples::

    python -m ledgerflow clean --raw s3a://lake/txn_raw --staged s3a://lake/staged/txn
    python -m ledgerflow load --staged s3a://lake/staged/txn --table s3a://lake/fact_txn
    python -m ledgerflow report --table s3a://lake/fact_txn --out s3a://lake/reports --run-date 2024-12-31
    python -m ledgerflow daily-batch --raw s3a://lake/txn_raw --out s3a://lake/processed --run-date 2024-12-31
    python -m ledgerflow daily-load --staged s3a://lake/txn_staged --table s3a://lake/fact_txn --run-date 2024-12-31
    python -m ledgerflow backfill --staged s3a://lake/txn_staged --table s3a://lake/fact_txn --progress s3a://lake/backfill_log
    python -m ledgerflow ingest --landing s3a://lake/landing_lines --out s3a://lake/ingested

Raw and staged inputs are Parquet datasets. Each job prints its counts as JSON.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import jobs, warehouse
from ledgerflow.session import apply_recommended_conf
from ledgerflow.sources.csvfiles import read_run_date_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerflow", description="Payment transaction ETL jobs")
    sub = p.add_subparsers(dest="job", required=True)
    clean = sub.add_parser("clean", help="clean all raw lines and stage them as CSV")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--staged", required=True)
    clean.add_argument("--run-ts")
    clean.add_argument("--run-date", help="with --csv: the run date whose folder is read")
    load = sub.add_parser("load", help="upsert a staged CSV set into the fact table")
    load.add_argument("--staged", required=True)
    load.add_argument("--table", required=True)
    report = sub.add_parser("report", help="write the three dated reports")
    report.add_argument("--table", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--run-date")
    batch = sub.add_parser("daily-batch", help="clean one run date into partitioned Parquet")
    batch.add_argument("--raw", required=True)
    batch.add_argument("--out", required=True)
    batch.add_argument("--run-date", required=True)
    batch.add_argument("--run-ts")
    for job in (clean, batch):
        job.add_argument("--csv", action="store_true", help="--raw holds one folder of CSV files per run date")
    reload = sub.add_parser("daily-load", help="reload one run date in the fact table")
    reload.add_argument("--staged", required=True)
    reload.add_argument("--table", required=True)
    reload.add_argument("--run-date", required=True)
    backfill = sub.add_parser("backfill", help="replay every staged run date")
    backfill.add_argument("--staged", required=True)
    backfill.add_argument("--table", required=True)
    backfill.add_argument("--progress", required=True)
    ingest = sub.add_parser("ingest", help="parse landed CSV lines, quarantining rejects")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--out", required=True)
    return p


def _raw_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Raw rows of a Parquet table, or of landed CSV files whose run date is given."""
    if not args.csv:
        return spark.read.parquet(args.raw)
    if not args.run_date:
        raise SystemExit("--csv needs --run-date")
    return read_run_date_csv(spark, args.raw, args.run_date)


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "clean":
        result = jobs.clean_transactions_job(
            spark, _raw_rows(spark, args), args.staged, args.run_ts
        ).counts
    elif args.job == "load":
        result = {"table_rows": jobs.load_job(spark, args.staged, args.table)}
    elif args.job == "report":
        fact = warehouse.read_fact_table(spark, args.table)
        out = jobs.report_job(spark, fact, args.out, args.run_date)
        result = {"table_rows": out.table_rows, "files": out.files, "kpis": out.kpis}
    elif args.job == "daily-batch":
        out = jobs.daily_batch_job(
            spark, _raw_rows(spark, args), args.run_date, args.out, args.run_ts
        )
        result = {"path": out.path, **out.counts}
    elif args.job == "daily-load":
        staged = spark.read.parquet(args.staged)
        count = jobs.daily_load_job(spark, args.table, staged, args.run_date)
        result = {"table_rows": count}
    elif args.job == "backfill":
        staged = spark.read.parquet(args.staged)
        log = jobs.backfill_replay(spark, args.table, staged, args.progress)
        result = {"run_dates": log.count()}
    else:
        out = jobs.landing_ingest_job(spark, spark.read.parquet(args.landing), args.out)
        result = {"raw": out.raw_path, "quarantine": out.quarantine_path, **out.counts}
    print(json.dumps(result, default=str))
    return result


if __name__ == "__main__":
    main()
