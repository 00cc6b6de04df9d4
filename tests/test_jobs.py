import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import quality
from ledgerflow.plans import jobs, warehouse
from rows import RUN_TS, fact_frame, fact_row, raw_frame, raw_line, sample_rows


def test_clean_job_stages_csv_and_counts_steps(spark, scratch):
    raw = raw_frame(spark, sample_rows() + [raw_line("P10", "1.00", line=9)])
    result = jobs.clean_transactions_job(spark, raw, f"{scratch}/staged", RUN_TS)
    funnel = quality.stage_funnel(raw).first().asDict()
    assert result.counts == funnel
    staged = jobs.read_staged_csv(spark, f"{scratch}/staged")
    assert sorted(r.transaction_id for r in staged.collect()) == ["P10", "P11", "P12"]
    # A second run replaces the staged files.
    jobs.clean_transactions_job(spark, raw.limit(1), f"{scratch}/staged", RUN_TS)
    assert jobs.read_staged_csv(spark, f"{scratch}/staged").count() == 1


def test_daily_batch_reads_one_run_and_rerun_is_stable(spark, scratch):
    day = dt.date(2024, 7, 2)
    raw = raw_frame(spark, [raw_line("A", batch=dt.date(2024, 7, 1)), raw_line("B", batch=day),
                            raw_line("C", batch=day, date=None)])
    first = jobs.daily_batch_job(spark, raw, day, f"{scratch}/out", RUN_TS)
    assert first.counts == {"rows_read": 2, "rows_written": 2}
    rows = sorted(map(tuple, jobs.read_run_output(spark, first.path).collect()), key=str)
    jobs.daily_batch_job(spark, raw, day, f"{scratch}/out", RUN_TS)
    assert sorted(map(tuple, jobs.read_run_output(spark, first.path).collect()), key=str) == rows
    assert {r[0] for r in rows} == {"B", "C"}


def test_report_job_writes_three_dated_files(spark, scratch):
    fact = fact_frame(spark, [fact_row("A", "60000.00"), fact_row("B", "5.00", merchant="Other")])
    result = jobs.report_job(spark, fact, f"{scratch}/reports", dt.date(2024, 12, 31))
    assert result.table_rows == 2
    assert result.files == [
        ("summary", "transaction_summary_2024-12-31.csv", 1),
        ("merchant", "merchant_performance_2024-12-31.csv", 2),
        ("risk", "risk_flagging_2024-12-31.csv", 1),
    ]
    risk = spark.read.option("header", True).csv(f"{scratch}/reports/risk_flagging_2024-12-31.csv")
    assert [r.transaction_id for r in risk.collect()] == ["A"]
    assert result.kpis["flagged_count"] == 1


def test_end_to_end_rerun_gives_the_same_table(spark, scratch):
    raw = raw_frame(spark, sample_rows())
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("P10", "1.00"), fact_row("Z", "2.00")]))
    run = jobs.end_to_end_run(spark, raw, table, f"{scratch}/staged", f"{scratch}/rep", RUN_TS, "2025-01-01")
    assert run.counts == {"raw_rows": 5, "cleaned_rows": 3, "table_rows": 4}
    before = sorted(map(tuple, warehouse.read_fact_table(spark, table).collect()), key=str)
    jobs.end_to_end_run(spark, raw, table, f"{scratch}/staged", f"{scratch}/rep", RUN_TS, "2025-01-01")
    assert sorted(map(tuple, warehouse.read_fact_table(spark, table).collect()), key=str) == before
    amounts = {r.transaction_id: r.amount for r in warehouse.read_fact_table(spark, table).collect()}
    assert str(amounts["P10"]) == "240.50" and str(amounts["Z"]) == "2.00"


def test_daily_cloud_run_reloads_the_run_date(spark, scratch):
    day = dt.date(2024, 7, 2)
    raw = raw_frame(spark, [raw_line("N", batch=day, date="2024-07-02")])
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("OLD", date=day), fact_row("KEEP", date=None)]))
    jobs.daily_cloud_run(spark, raw, table, day, f"{scratch}/processed", RUN_TS)
    got = {r.transaction_id for r in warehouse.read_fact_table(spark, table).collect()}
    assert got == {"N", "KEEP"}
    assert spark.read.parquet(f"{scratch}/processed/2024-07-02").where(F.col("transaction_id") == "N").count() == 1


def test_command_line_clean_then_load(spark, scratch, data_dir):
    from ledgerflow.__main__ import main

    raw = f"{data_dir}/sf0.001/txn_raw.parquet"
    counts = main(["clean", "--raw", raw, "--staged", f"{scratch}/staged", "--run-ts", "2025-01-01T00:00:00"])
    loaded = main(["load", "--staged", f"{scratch}/staged", "--table", f"{scratch}/fact"])
    assert loaded["table_rows"] == counts["after_status"]


def test_staging_keeps_empty_text_apart_from_null(spark, scratch):
    rows = [fact_row("", currency=""), fact_row(None, currency=None), fact_row("A", merchant=" ")]
    jobs.write_staged_csv(fact_frame(spark, rows), f"{scratch}/staged")
    got = {(r.transaction_id, r.currency, r.merchant) for r in jobs.read_staged_csv(spark, f"{scratch}/staged").collect()}
    assert got == {("", "", "Acme Co"), (None, None, "Acme Co"), ("A", "USD", " ")}


def test_a_rerun_replaces_the_run_folder_whole(spark, scratch):
    day = dt.date(2024, 7, 2)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        raw = [raw_line("A", batch=day, date="2024-06-30"), raw_line("B", batch=day, date="2024-07-02")]
        jobs.daily_batch_job(spark, raw_frame(spark, raw), day, f"{scratch}/out", RUN_TS)
        again = jobs.daily_batch_job(spark, raw_frame(spark, raw[1:]), day, f"{scratch}/out", RUN_TS)
        assert [r.transaction_id for r in jobs.read_run_output(spark, again.path).collect()] == ["B"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_staged_rows_come_back_equal(spark, scratch):
    # Made-up names that CSV could tear, trim or take for a null.
    names = ["a\nb", "a\r\nb\r", "\r", '"', 'say ""hi"", "you"', "\\N", "\\\\N", "\\", "a\\", '\\"', ",", " padded ", "", None, "#", "x" * 5000, "caf\u00e9\u2028"]
    at = dt.datetime(2025, 1, 1, 12, 30, 15, 123456, tzinfo=dt.timezone.utc)
    rows = [fact_row(f"T{i}", merchant=name, category=name, currency=name, processed=at) for i, name in enumerate(names)]
    fact = fact_frame(spark, rows)
    jobs.write_staged_csv(fact, f"{scratch}/staged")
    assert sorted(map(str, jobs.read_staged_csv(spark, f"{scratch}/staged").collect())) == sorted(map(str, fact.collect()))


def test_names_with_line_breaks_stay_one_row_end_to_end(spark, scratch):
    at = dt.datetime(2025, 1, 1, 0, 0, 0, 654321, tzinfo=dt.timezone.utc)
    raw = raw_frame(spark, [raw_line("A", merchant='two\nlines "x"'), raw_line("B", merchant="\\n")])
    jobs.end_to_end_run(spark, raw, f"{scratch}/fact", f"{scratch}/staged", f"{scratch}/reports", at, "2025-01-01")
    rows = warehouse.read_fact_table(spark, f"{scratch}/fact").collect()
    assert {(r.transaction_id, r.merchant) for r in rows} == {("A", 'Two\nLines "X"'), ("B", "\\N")}
    assert {r.processed_at.microsecond for r in rows} == {654321}


LANDED = "file_name string, batch_date date, line_no long, line string"
HEADER = "transaction_id,date,merchant,category,amount,currency,status,account_id,fee_amount"


def test_landed_lines_are_cleaned_without_rejected_ones(spark, scratch):
    day, later = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    files = {
        ("a.csv", day): [
            HEADER,
            "T1,2024-01-05,acme,card,not a number,usd,completed,ACC1,1.00",  # rejected, so no first line
            "T2,2024-01-05,acme,card,10.00,usd,pending,ACC1,1.00",  # first, and dropped by a later step
        ],
        ("b.csv", later): [
            "\ufeffmemo,status,amount,transaction_id,date,merchant,category,currency,account_id,fee_amount\r",
            '"x,y",completed,"1,234.56",T1,01/31/2024,acme,card,usd,ACC1,1.00\r',
            "x,completed,10.00,T2,01/31/2024,acme,card,usd,ACC1,1.00\r",
            "x,completed,20.00,T3,02/30/2024,acme,card,usd,ACC1,NA\r",
        ],
        ("c.csv", day): ["transaction_id,amount", "T3,1.00"],
    }
    lines = [(name, date, i, text) for (name, date), texts in files.items() for i, text in enumerate(texts, 1)]
    result = jobs.clean_landed_csv(spark, spark.createDataFrame(lines, LANDED), f"{scratch}/out", f"{scratch}/staged", RUN_TS)
    rows = jobs.read_staged_csv(spark, f"{scratch}/staged").collect()
    assert {(r.transaction_id, r.date, str(r.amount)) for r in rows} == {("T1", dt.date(2024, 1, 31), "1234.56"), ("T3", None, "20.00")}
    assert result.counts == {"rejected_lines": 2, "rows_read": 4, "after_dedupe": 3, "after_amount": 3, "after_status": 2, "large_count": 0}
