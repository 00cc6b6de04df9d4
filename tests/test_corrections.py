"""Changes of the fact table that follow the raw lines: corrections, and a table made anew."""

import datetime as dt
import itertools
import random

from ledgerflow.operators import quality
from ledgerflow.plans import jobs, publish, warehouse
from rows import RUN_TS, fact_frame, fact_row, raw_frame, raw_line, staged_frame

DAYS = [dt.date(2024, 7, d) for d in (1, 2, 3, 4)]


def rows_of(spark, table):
    return sorted((tuple(r) for r in warehouse.read_fact_table(spark, table).collect()), key=str)


def test_corrections_replace_remove_and_keep(spark, scratch):
    table = f"{scratch}/fact"
    stored = [fact_row(i, "1.00") for i in ("same", "gone", "gone", "null status", "fixed", "fixed", "no amount", "unsent", None, None)]
    warehouse.append_rows(spark, table, fact_frame(spark, stored))
    raw = raw_frame(spark, [
        raw_line("gone"), raw_line("gone", status=" REFUNDED\u00a0", batch=DAYS[1]),
        raw_line("null status", status=None),
        raw_line("fixed", status="pending"), raw_line("fixed", "7.00", status=" Completed ", merchant=" ", date="2024-03-09", file="in_b.csv"),
        raw_line("no amount", "0.00"), raw_line("not stored"), raw_line(None, status="failed"), raw_line("same", "1.00"),
    ])
    assert jobs.apply_raw_corrections(spark, table, raw, RUN_TS) == 6
    rows = warehouse.read_fact_table(spark, table).collect()
    assert sorted((str(r.transaction_id), str(r.amount), r.merchant) for r in rows) == [
        ("None", "1.00", "Acme Co"), ("None", "1.00", "Acme Co"), ("fixed", "7.00", None),
        ("no amount", "1.00", "Acme Co"), ("same", "1.00", "Acme Co"), ("unsent", "1.00", "Acme Co"),
    ]
    assert next(r.transaction_month for r in rows if r.transaction_id == "fixed") == 3
    assert quality.fact_raw_reconciliation(warehouse.read_fact_table(spark, table), raw).count() == 0
    before = rows_of(spark, table)
    jobs.apply_raw_corrections(spark, table, raw, RUN_TS)
    assert rows_of(spark, table) == before


def test_rebuilt_table_equals_runs_replayed_one_by_one(spark, scratch):
    rng = random.Random(7)
    raw = raw_frame(spark, [
        raw_line(
            rng.choice([None, *"abcdefgh"]), rng.choice(["5.00", "9.50", "0.00", None, "60000.00"]), rng.choice(["completed", " COMPLETED", "pending", None]),
            merchant=rng.choice([None, " ", "acme"]), date=rng.choice([None, "2024-02-30", "2024-05-06"]), batch=rng.choice(DAYS), file=rng.choice(["a", "b"]), line=line,
        )
        for line in range(120)
    ])
    replayed = f"{scratch}/replayed"
    for day in DAYS:
        run = jobs.daily_batch_job(spark, raw, day, f"{scratch}/runs", RUN_TS)
        warehouse.upsert_rows(spark, replayed, jobs.read_run_output(spark, run.path), order=None)
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("old", date=dt.date(2023, 1, 1))]))
    assert jobs.rebuild_fact_from_raw(spark, table, raw, RUN_TS) == len(rows_of(spark, table))
    assert rows_of(spark, table) == rows_of(spark, replayed)


def test_a_failed_rebuild_leaves_the_table(spark, scratch, monkeypatch):
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, [fact_row("old"), fact_row("older", date=None)]))
    before = rows_of(spark, table)
    moves, move = itertools.count(), publish.move

    def failing(*args):
        if next(moves) == 2:
            raise OSError("the disk is gone")
        move(*args)

    monkeypatch.setattr(publish, "move", failing)
    try:
        jobs.rebuild_fact_from_raw(spark, table, raw_frame(spark, [raw_line("new")]), RUN_TS)
    except OSError:
        monkeypatch.undo()
    assert rows_of(spark, table) == before


def test_a_load_is_reconciled_with_names_of_white_space(spark, scratch):
    staged = staged_frame(spark, [(1, DAYS[0], fact_row("A", merchant=" ")), (2, DAYS[0], fact_row("B", merchant=""))])
    warehouse.upsert_rows(spark, f"{scratch}/fact", staged)
    table = warehouse.read_fact_table(spark, f"{scratch}/fact")
    assert {(r.transaction_id, r.merchant) for r in table.collect()} == {("A", " "), ("B", None)}
    checked = quality.reconcile_staged_to_fact(staged, table).first()
    assert (checked.missing_ids, checked.changed_rows) == (0, 0)
