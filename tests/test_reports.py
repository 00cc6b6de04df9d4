import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions.money import money_average, money_share_pct
from ledgerflow.operators import cleaning, reports
from rows import RUN_TS, fact_frame, fact_row, raw_frame, raw_line, sample_rows

D = Decimal


def test_sample_rows_reports(spark):
    cleaned = cleaning.clean_transactions(raw_frame(spark, sample_rows()), RUN_TS)
    summary = {r.category: r for r in reports.category_summary(cleaned).collect()}
    assert {c: r.volume_pct for c, r in summary.items()} == {
        "Card Payment": D("0.39"), "International": D("99.48"), "Internal  Transfer": D("0.13"),
    }
    kpis = reports.executive_kpis(cleaned).first()
    assert (kpis.total_volume, kpis.avg_transaction) == (D("61520.40"), D("20506.80"))
    assert kpis.top_merchant == "Orla & Finch"
    assert [r.transaction_id for r in reports.large_transactions(cleaned).collect()] == ["P11"]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame(
        [(D("0.05"), 2), (D("-0.05"), 2), (D("1.00"), 3), (D("2.00"), 3), (D("0.01"), 0)],
        "total decimal(38,2), n long",
    )
    got = [r[0] for r in df.select(money_average(F.col("total"), F.col("n"))).collect()]
    assert got == [D("0.03"), D("-0.03"), D("0.33"), D("0.67"), None]
    pct = spark.createDataFrame([(D("1.00"), D("8.00")), (D("1.00"), D("0.00"))], "a decimal(38,2), b decimal(38,2)")
    assert [r[0] for r in pct.select(money_share_pct(F.col("a"), F.col("b"))).collect()] == [D("12.50"), None]


def test_ties_in_the_merchant_report_go_to_the_first_name(spark):
    fact = fact_frame(
        spark,
        [fact_row("1", "10.00", merchant="Beta"), fact_row("2", "10.00", merchant="Alpha"),
         fact_row("3", "5.00", merchant="Gamma"), fact_row("4", "99.00", merchant="Unknown Merchant"),
         fact_row("5", "99.00", merchant=None)],
    )
    top = reports.merchant_performance(fact, 1).collect()
    assert [r.merchant for r in top] == ["Alpha"]
    assert [r.merchant for r in reports.merchant_performance(fact, 10).collect()] == ["Alpha", "Beta", "Gamma"]


def test_empty_table_gives_empty_reports_and_zero_kpis(spark):
    fact = fact_frame(spark, [])
    assert reports.category_summary(fact).count() == 0
    assert reports.risk_report(fact).count() == 0
    k = reports.executive_kpis(fact).collect()
    assert len(k) == 1
    assert (k[0].total_records, k[0].total_volume, k[0].avg_transaction) == (0, D("0.00"), D("0.00"))
    assert (k[0].flagged_count, k[0].top_merchant, k[0].top_merchant_volume) == (0, None, None)


def test_summary_laws(spark, data_dir):
    fact = spark.read.parquet(f"{data_dir}/sf0.01/fact_txn.parquet")
    rows = reports.category_summary(fact).collect()
    assert sum(r.transaction_count for r in rows) == fact.count()
    no_null_fee = fact.where(F.col("fee_amount").isNull()).count() == 0
    for r in rows:
        if no_null_fee:
            assert r.total_fees + r.net_volume == r.total_volume
    volumes = [r.total_volume for r in rows]
    assert volumes == sorted(volumes, reverse=True)
    daily = reports.daily_category_summary(fact)
    per_date = daily.groupBy("date").agg(F.sum("transaction_count").alias("n"))
    expected = fact.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    assert per_date.exceptAll(expected).count() == 0


def test_risk_report_uses_the_stored_flag(spark):
    fact = fact_frame(
        spark,
        [fact_row("A", "60000.00", large=0), fact_row("B", "10.00", large=1),
         fact_row("C", "70000.00", large=1), fact_row("C", "70000.00", large=1)],
    )
    assert [r.transaction_id for r in reports.risk_report(fact).collect()] == ["C", "C", "B"]


def test_partition_stats_null_partition(spark):
    fact = fact_frame(spark, [fact_row("A", date=None), fact_row(None, date=dt.date(2024, 3, 1))])
    rows = {(r.transaction_year, r.transaction_month): r for r in reports.fact_partition_stats(fact).collect()}
    assert rows[(None, None)].distinct_ids == 1
    assert rows[(2024, 3)].distinct_ids == 0


def test_late_lines_change_a_published_report(spark):
    day, late = dt.date(2024, 7, 5), dt.date(2024, 7, 7)
    rows = [
        raw_line("A", "30.00", date="2024-07-05", category="card", batch=day),
        raw_line("B", "10.00", date="2024-07-05", category=" ", batch=late),
        raw_line("A", "99.00", date="2024-07-05", category="card", batch=late),  # its id came earlier: changes nothing
        raw_line("C", "5.00", date="2024-07-01", category="card", batch=day),
        raw_line("D", "5.00", date=None, batch=day),
    ]
    cleaned = cleaning.clean_transactions(raw_frame(spark, rows), RUN_TS, also=["batch_date"])
    got = {(r.date.day, r.category): tuple(map(str, r[2:])) for r in reports.late_line_impact(cleaned).collect()}
    assert got == {
        (5, "Card"): ("1", "1", "30.00", "30.00", "100.00", "75.00"),
        (5, None): ("0", "1", "0.00", "10.00", "0.00", "25.00"),
        (1, "Card"): ("0", "1", "0.00", "5.00", "None", "100.00"),
    }
