import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators import cleaning
from ledgerflow.operators.scoring import suspicious_transaction_scoring
from ledgerflow.operators.sketches import approx_distinct_ids, merchant_heavy_hitters
from rows import fact_frame, fact_row


def test_distinct_estimate_within_five_percent(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/txn_raw.parquet")
    exact = {r[0]: r[1] for r in raw.groupBy("batch_date").agg(F.count_distinct("transaction_id")).collect()}
    est = {r.batch_date: r.approx_ids for r in approx_distinct_ids(raw).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * max(n, 1)


def test_heavy_hitters_follow_the_share_rule(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/txn_raw.parquet")
    cleaned = cleaning.clean_transactions(raw)
    total = cleaned.count()
    counts = {r[0]: r[1] for r in cleaned.groupBy("merchant").count().collect()}
    got = {r.merchant: r.est_rows for r in merchant_heavy_hitters(cleaned, share=0.01).collect()}
    for m, n in counts.items():
        if m is None or m == "Unknown Merchant":
            assert m not in got
        elif n >= 0.01 * total:
            assert abs(got[m] - n) <= 0.05 * n
        elif n < 0.008 * total:
            assert m not in got


def test_suspicion_signals(spark):
    day = dt.date(2024, 5, 1)
    rows = [fact_row(f"N{i}", "100.00", date=day, account="ACC9", merchant=f"M{i}") for i in range(12)]
    rows += [
        fact_row("NEAR", "47123.45", date=dt.date(2024, 5, 2), account="ACC1"),
        fact_row("ROUND", "3000.00", date=dt.date(2024, 5, 3), account="ACC2"),
        fact_row("BIG", "90000.00", date=dt.date(2024, 5, 4), account="ACC3"),
        fact_row("DUP1", "12.34", date=dt.date(2024, 5, 5), account="ACC4", merchant="Same"),
        fact_row("DUP2", "12.34", date=dt.date(2024, 5, 5), account="ACC4", merchant="Same"),
    ]
    out = {r.transaction_id: r for r in suspicious_transaction_scoring(fact_frame(spark, rows)).collect()}
    assert "near_threshold" in out["NEAR"].reasons
    assert "round_amount" in out["ROUND"].reasons
    assert "large" in out["BIG"].reasons
    assert "repeat_charge" in out["DUP1"].reasons and "repeat_charge" in out["DUP2"].reasons
    assert "velocity" in out["N0"].reasons
    assert out["N0"].score == 2 and out["NEAR"].score == 3
    assert len(out) == len(rows)
