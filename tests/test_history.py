"""Versions of transactions, past reports, previews of loads and repaired keys."""

import datetime as dt
import random

from ledgerflow.operators import cleaning, history, quality, reports
from ledgerflow.plans import jobs, warehouse
from rows import RUN_TS, fact_frame, fact_row, raw_frame, raw_line, staged_frame

DAYS = [dt.date(2024, 7, d) for d in (1, 2, 3, 4)]


def test_versions_hold_until_values_change(spark):
    raw = raw_frame(spark, [
        raw_line("A", "5.00", batch=DAYS[0], line=2), raw_line("A", "6.00", batch=DAYS[0], line=3),
        raw_line("A", "6.00", batch=DAYS[1], merchant=" ACME co ", status="COMPLETED"),  # only case and white space differ
        raw_line("A", None, batch=DAYS[2], status="failed"), raw_line("A", "6.00", batch=DAYS[3]),
        raw_line(None, batch=DAYS[0]), raw_line("B", None, fee=None, merchant=" ", batch=DAYS[1]),
    ])
    got = sorted((r.transaction_id, r.valid_from.day, r.valid_to and r.valid_to.day, str(r.amount), r.merchant) for r in history.transaction_history(raw).collect())
    assert got == [("A", 1, 3, "6.00", "Acme Co"), ("A", 3, 4, "None", "Acme Co"), ("A", 4, None, "6.00", "Acme Co"), ("B", 2, None, "None", None)]


def test_past_reports_equal_the_table_after_each_run(spark, scratch):
    rng = random.Random(11)
    raw = raw_frame(spark, [
        raw_line(rng.choice([None, *"abcdef"]), rng.choice(["5.00", "9.50", "0.00"]), rng.choice(["completed", "completed", "pending"]),
                 category=rng.choice([None, " ", "card", "wire"]), fee=rng.choice([None, "0.10"]), batch=rng.choice(DAYS), line=line)
        for line in range(40)
    ])
    for _ in range(2):  # a second run replaces the files of the first
        found = jobs.backfill_summary_reports(spark, raw, f"{scratch}/reports")
    for day in DAYS:
        table = cleaning.replayed_runs(raw.where(raw.batch_date <= day), RUN_TS)
        want = reports.category_summary(table).collect()
        assert sorted(map(str, found.where(found.batch_date == day).drop("batch_date").collect())) == sorted(map(str, want))
        written = spark.read.option("header", True).csv(f"{scratch}/reports/transaction_summary_{day}.csv")
        assert written.count() == len(want)


def test_preview_tells_what_a_load_changes(spark, scratch):
    stored = [fact_row("same"), fact_row("new values"), fact_row("twice"), fact_row("twice"), fact_row("untouched"), fact_row(None, "3.00"), fact_row("no name", merchant=None)]
    staged = staged_frame(spark, [
        (1, DAYS[0], fact_row("same", "1.00")), (2, DAYS[0], fact_row("same", processed=RUN_TS)), (3, DAYS[0], fact_row("new values", "7.00", merchant="acme co")),
        (4, DAYS[0], fact_row("twice")), (5, DAYS[0], fact_row("added", "2.00")), (6, DAYS[0], fact_row(None, "4.00")), (7, DAYS[0], fact_row("no name", merchant="")),
    ])
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, stored))
    fact = warehouse.read_fact_table(spark, table)
    before = fact.agg({"amount": "sum"}).first()[0]
    rows = quality.load_preview(fact, staged).collect()
    assert {r.transaction_id: (r.action, r.replaced_rows, r.changed_columns) for r in rows} == {
        "same": ("same", 1, []), "no name": ("same", 1, []), "new values": ("update", 1, ["merchant", "amount", "net_amount"]),
        "twice": ("update", 2, []), "added": ("insert", 0, []), None: ("update", 1, ["amount", "net_amount"]),
    }
    warehouse.upsert_rows(spark, table, staged)
    after = warehouse.read_fact_table(spark, table).agg({"amount": "sum"}).first()[0]
    assert sum(r.amount_change for r in rows) == after - before


def test_repaired_keys_keep_the_last_load(spark, scratch):
    later = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    moved = fact_row("moved", date=dt.date(2024, 5, 1), processed=later)
    stored = [
        fact_row("moved"), moved, moved, fact_row("unclear", "1.00", processed=later), fact_row("unclear", "2.00", processed=later), fact_row("unclear", "3.00"),
        fact_row(None), fact_row(None), fact_row("once"),
    ]
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, stored))
    for _ in range(2):  # a second repair changes nothing
        count, unresolved = warehouse.repair_keys(spark, table)
        rows = warehouse.read_fact_table(spark, table).collect()
        assert sorted((str(r.transaction_id), str(r.amount), r.date.month) for r in rows) == [
            ("None", "100.00", 1), ("None", "100.00", 1), ("moved", "100.00", 5), ("once", "100.00", 1), ("unclear", "1.00", 1), ("unclear", "2.00", 1)]
        assert count == 6 and [r[0] for r in unresolved.collect()] == ["unclear"]
