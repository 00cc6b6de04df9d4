import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import ISO_DATE, US_DATE, parse_date
from ledgerflow.functions.text import strip_whitespace, title_case
from ledgerflow.operators import cleaning, quality
from ledgerflow.schema import RAW_LINE_COLUMNS, validate_schema
from rows import RUN_TS, raw_frame, raw_line, sample_rows

D = Decimal


def test_dedupe_keeps_first_line_in_arrival_order(spark):
    df = raw_frame(
        spark,
        [
            raw_line("T1", "5.00", batch=dt.date(2024, 7, 2), line=2),
            raw_line("T1", "7.00", batch=dt.date(2024, 7, 1), file="b.csv", line=9),
            raw_line("T1", "9.00", batch=dt.date(2024, 7, 1), file="a.csv", line=3),
            raw_line("T2", "1.00"),
        ],
    )
    out = {r.transaction_id: r.amount for r in cleaning.dedupe_keep_first(df).collect()}
    assert out == {"T1": D("9.00"), "T2": D("1.00")}
    latest = {r.transaction_id: r.amount for r in cleaning.latest_row_per_id(df).collect()}
    assert latest == {"T1": D("5.00"), "T2": D("1.00")}


def test_null_ids_form_one_id(spark):
    df = raw_frame(spark, [raw_line(None, "1.00", line=2), raw_line(None, "2.00", line=3)])
    rows = cleaning.dedupe_keep_first(df).collect()
    assert len(rows) == 1 and rows[0].amount == D("1.00")
    assert cleaning.dedupe_any(df).count() == 1


def test_first_line_failing_a_later_step_drops_the_id(spark):
    df = raw_frame(
        spark,
        [
            raw_line("NEG", "-5.00", line=2),
            raw_line("NEG", "5.00", line=3),
            raw_line("PEND", "5.00", status="pending", line=4),
            raw_line("PEND", "5.00", status="completed", line=5),
            raw_line("OK", "5.00", status=" Completed ", line=6),
        ],
    )
    ids = {r.transaction_id for r in cleaning.clean_transactions(df, RUN_TS).collect()}
    assert ids == {"OK"}


def test_invalid_amounts_are_dropped(spark):
    df = raw_frame(
        spark,
        [raw_line("A", "0.00"), raw_line("B", None), raw_line("C", "-1.00"), raw_line("D", "0.01")],
    )
    assert [r.transaction_id for r in cleaning.remove_invalid_amounts(df).collect()] == ["D"]


def test_sample_rows_after_the_six_steps(spark):
    df = raw_frame(spark, sample_rows())
    out = {r.transaction_id: r for r in cleaning.clean_transactions(df, RUN_TS).collect()}
    assert set(out) == {"P10", "P11", "P12"}
    assert out["P10"].merchant == "Brightwater Mills"
    assert out["P11"].merchant == "Orla & Finch"
    assert (out["P12"].merchant, out["P12"].category) == ("Unknown Merchant", "Internal  Transfer")
    assert {r.currency for r in out.values()} == {"USD", "CHF", "GBP"}
    assert (out["P10"].net_amount, out["P11"].net_amount) == (D("239.25"), D("61169.40"))
    assert out["P12"].net_amount is None
    assert {r.transaction_id for r in out.values() if r.is_large_transaction} == {"P11"}
    assert (out["P11"].transaction_year, out["P11"].transaction_month, out["P11"].transaction_quarter) == (2024, 8, 3)
    assert all(1 <= r.transaction_quarter <= 4 for r in out.values())
    assert all(r.status == "completed" for r in out.values())
    assert all(r.processed_at == dt.datetime(2025, 1, 1) for r in out.values())


def test_fill_happens_before_strip(spark):
    df = raw_frame(spark, [raw_line("A", merchant="   "), raw_line("B", merchant=None)])
    std = {r.transaction_id: r.merchant for r in cleaning.standardize_formats(
        cleaning.impute_missing_values(df)).collect()}
    assert std == {"A": "", "B": "Unknown Merchant"}
    cleaned = {r.transaction_id: r.merchant for r in cleaning.clean_transactions(df).collect()}
    assert cleaned == {"A": None, "B": "Unknown Merchant"}


def test_impute_keeps_blank_text(spark):
    df = raw_frame(spark, [raw_line("A", merchant=" ", category=None)])
    row = cleaning.impute_missing_values(df).first()
    assert (row.merchant, row.category) == (" ", "Uncategorized")


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("o'neil-smith", "O'Neil-Smith"),
        ("at&t", "At&T"),
        ("3m co", "3M Co"),
        ("9th co", "9Th Co"),
        ("r&d", "R&D"),
        ("ACH  PAYMENT", "Ach  Payment"),
        ("\t goldman SACHS　\n", "Goldman Sachs"),
        ("   ", ""),
    ],
)
def test_strip_and_title_case(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(title_case(strip_whitespace(F.col("s")))).first()[0] == expected


def test_status_and_currency_normalised(spark):
    df = raw_frame(spark, [raw_line("A", status=" Completed\t", currency=" gbp ")])
    row = cleaning.standardize_formats(df).first()
    assert (row.status, row.currency) == ("completed", "GBP")
    kept = cleaning.filter_completed(
        raw_frame(spark, [raw_line("A", status=" COMPLETED "), raw_line("B", status="complete"),
                          raw_line("C", status=None)])
    )
    assert [r.transaction_id for r in kept.collect()] == ["A"]
    assert kept.first().status == " COMPLETED "


def test_large_flag_boundary_and_null_fee(spark):
    df = raw_frame(
        spark,
        [raw_line("A", "49999.99"), raw_line("B", "50000.00"), raw_line("C", "10.00", fee=None)],
    )
    out = {r.transaction_id: r for r in cleaning.enrich_transactions(df, RUN_TS).collect()}
    assert out["A"].is_large_transaction == 0 and out["B"].is_large_transaction == 1
    assert out["C"].net_amount is None
    none_amount = cleaning.enrich_transactions(raw_frame(spark, [raw_line("X", None)]), RUN_TS)
    assert none_amount.first().is_large_transaction == 0


def test_dates_lenient_and_strict(spark):
    df = raw_frame(spark, [raw_line("A", date="2024-02-30"), raw_line("B", date=None),
                           raw_line("C", date="2024-02-29")])
    out = {r.transaction_id: r.date for r in cleaning.standardize_formats(df).collect()}
    assert out == {"A": None, "B": None, "C": dt.date(2024, 2, 29)}
    with pytest.raises(Exception, match="unparseable date"):
        cleaning.standardize_formats(df, strict_dates=True).collect()


def test_validate_schema_names_every_missing_column(spark):
    df = raw_frame(spark, [raw_line("A")]).drop("amount", "status")
    with pytest.raises(ValueError, match="amount, status"):
        validate_schema(df)
    assert validate_schema(raw_frame(spark, [raw_line("A")]))


def test_clean_result_does_not_depend_on_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet")
    one = cleaning.clean_transactions(raw.coalesce(1), RUN_TS)
    many = cleaning.clean_transactions(raw.repartition(8), RUN_TS)
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, many.collect()), key=str)


def test_clean_plan_stays_in_the_jvm_with_one_shuffle(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_raw.parquet")
    plan = cleaning.clean_transactions(raw, RUN_TS)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def test_raw_columns_unchanged_by_row_filters(spark):
    df = raw_frame(spark, [raw_line("A", merchant=" x ")])
    assert cleaning.remove_invalid_amounts(df).columns == RAW_LINE_COLUMNS
    assert cleaning.remove_invalid_amounts(df).first().merchant == " x "


@pytest.mark.parametrize(
    "raw, expected",
    [("ÉCOLE privée", "École Privée"), (" ", ""), ("mc'allister & sons", "Mc'Allister & Sons")],
)
def test_title_case_beyond_ascii(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(title_case(strip_whitespace(F.col("s")))).first()[0] == expected


def test_dates_in_several_formats(spark):
    texts = ["2024-02-29", "02/29/2024", "2024-02-30", "13/01/2024", "2/9/2024", "2024/02/09", "", None, " 2024-02-09"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    read = [r[0] for r in df.select(parse_date(F.col("text"), (ISO_DATE, US_DATE))).collect()]
    assert read == [dt.date(2024, 2, 29)] * 2 + [None] * 7
    assert [r[0] for r in df.select(parse_date(F.col("text"), ("dd.MM.yyyy", "dd/MM/yyyy"))).collect()][3] == dt.date(2024, 1, 13)
    with pytest.raises(Exception, match="unparseable date: 13/01/2024"):
        df.where("text = '13/01/2024'").select(parse_date(F.col("text"), (ISO_DATE, US_DATE), strict=True)).collect()


def test_rejects_and_cleaned_rows_make_up_the_input(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        raw = spark.read.parquet(f"{data_dir}/{folder}/txn_raw.parquet")
        rejects = {r.reason: r["count"] for r in quality.cleaning_rejects(raw).groupBy("reason").count().collect()}
        funnel = quality.stage_funnel(raw).first()
        assert rejects == {
            "duplicate": funnel.rows_read - funnel.after_dedupe,
            "invalid_amount": funnel.after_dedupe - funnel.after_amount,
            "not_completed": funnel.after_amount - funnel.after_status,
        }


def test_rejects_name_the_first_step(spark):
    twice = raw_line("A", line=3)
    rows = [twice, twice, raw_line("A", "0.00", status=None, line=2), raw_line(None, line=4), raw_line(None, None, line=5), raw_line("B", status=None, line=6), raw_line("C", line=7), raw_line("C", line=7)]
    got = sorted((r.line_no, str(r.transaction_id), r.reason) for r in quality.cleaning_rejects(raw_frame(spark, rows)).collect())
    assert got == [(2, "A", "invalid_amount"), (3, "A", "duplicate"), (3, "A", "duplicate"), (5, "None", "duplicate"), (6, "B", "not_completed"), (7, "C", "duplicate")]
