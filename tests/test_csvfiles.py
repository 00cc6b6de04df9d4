import pytest

from ledgerflow.operators.cleaning import clean_transactions
from ledgerflow.plans.jobs import csv_writer
from ledgerflow.schema import RAW_COLUMNS
from ledgerflow.sources.csvfiles import read_raw_csv, read_run_date_csv


def test_raw_csv_round_trip(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet").select(*RAW_COLUMNS)
    csv_writer(raw).csv(f"{scratch}/2024-07-01")
    back = read_raw_csv(spark, f"{scratch}/2024-07-01").select(*RAW_COLUMNS)

    def norm(df):
        # Text that is empty or a missing-value token reads back as null.
        return sorted((tuple(None if v in ("", "NA", "N/A", "NULL", "null", "NaN") else v for v in r)
                       for r in df.collect()), key=str)

    assert norm(back) == norm(raw)
    dated = read_run_date_csv(spark, scratch, "2024-07-01")
    assert dated.count() == raw.count()
    assert {r.batch_date.isoformat() for r in dated.select("batch_date").distinct().collect()} == {"2024-07-01"}


def test_files_with_different_headers_are_read_by_name(spark, scratch):
    row = {c: c for c in RAW_COLUMNS} | {"amount": "5.00", "fee_amount": "1.00"}
    for i, columns in enumerate([RAW_COLUMNS, RAW_COLUMNS[::-1]]):
        csv_writer(spark.createDataFrame([tuple(row[c] for c in columns)], list(columns))).csv(f"{scratch}/{i}")
        read = read_raw_csv(spark, f"{scratch}/{i}").first()
        assert (read.merchant, read.category, read.line_no >= 0) == ("merchant", "category", True)
    csv_writer(spark.createDataFrame([tuple(row.values()) + ("more",)], [*row, "memo"])).csv(f"{scratch}/a memo")
    for multi_line in (False, True):
        rows = read_raw_csv(spark, f"{scratch}/*", multi_line).select(*RAW_COLUMNS).collect()
        assert [(r.merchant, r.category, str(r.amount), str(r.fee_amount)) for r in rows] == [("merchant", "category", "5.00", "1.00")] * 3
    csv_writer(spark.createDataFrame([("T1", "5.00")], ["transaction_id", "amount"])).csv(f"{scratch}/short")
    with pytest.raises(ValueError, match="missing required columns: date, merchant"):
        read_raw_csv(spark, f"{scratch}/*")


def test_csv_files_can_be_cleaned(spark, data_dir, scratch):
    day = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet").where("batch_date = '2024-07-01'")
    ordered = day.orderBy("file_name", "line_no").select(*RAW_COLUMNS).coalesce(1)
    csv_writer(ordered).csv(f"{scratch}/2024-07-01")
    columns = ["transaction_id", "merchant", "amount", "status"]
    got = clean_transactions(read_run_date_csv(spark, scratch, "2024-07-01"), run_ts="2025-01-01")
    want = clean_transactions(day, run_ts="2025-01-01")
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
