import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import jobs, warehouse
from rows import fact_frame, fact_row, staged_frame

D = Decimal
DEC1 = dt.date(2024, 12, 1)
DEC2 = dt.date(2024, 12, 2)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def seeded(spark, scratch, rows):
    table = f"{scratch}/fact"
    warehouse.append_rows(spark, table, fact_frame(spark, rows))
    return table


def test_upsert_last_staged_row_wins_and_moves_rows(spark, scratch):
    table = seeded(
        spark,
        scratch,
        [
            fact_row("A", "1.00", date=dt.date(2024, 3, 5)),
            fact_row("B", "2.00", date=dt.date(2024, 4, 5)),
            fact_row("B", "2.00", date=dt.date(2024, 4, 5)),
            fact_row(None, "3.00", date=None),
        ],
    )
    batch = staged_frame(
        spark,
        [
            (1, DEC1, fact_row("A", "10.00", date=dt.date(2024, 11, 1))),
            (2, DEC1, fact_row("A", "11.00", date=dt.date(2024, 11, 2), merchant="")),
            (3, DEC1, fact_row(None, "30.00", date=dt.date(2024, 11, 3))),
        ],
    )
    count = warehouse.upsert_rows(spark, table, batch)
    out = warehouse.read_fact_table(spark, table)
    got = {(r.transaction_id, r.amount, r.merchant) for r in out.collect()}
    assert got == {("A", D("11.00"), None), ("B", D("2.00"), "Acme Co"), (None, D("30.00"), "Acme Co")}
    assert count == out.count() == 4
    # March and the null-date partition lost their only rows: both are now empty.
    months = {(r.transaction_year, r.transaction_month) for r in out.select(
        "transaction_year", "transaction_month").distinct().collect()}
    assert months == {(2024, 4), (2024, 11)}
    before = rows_of(out)
    warehouse.upsert_rows(spark, table, batch)
    assert rows_of(warehouse.read_fact_table(spark, table)) == before


def test_replace_date_keeps_null_dates_and_other_days(spark, scratch):
    table = seeded(
        spark,
        scratch,
        [fact_row("A", date=DEC1), fact_row("B", date=DEC2), fact_row("C", date=None)],
    )
    staged = staged_frame(spark, [(1, DEC1, fact_row("N", date=dt.date(2024, 11, 20)))])
    jobs.daily_load_job(spark, table, staged, DEC1)
    got = {r.transaction_id for r in warehouse.read_fact_table(spark, table).collect()}
    assert got == {"B", "C", "N"}
    # A run with no staged rows only deletes.
    jobs.daily_load_job(spark, table, staged, DEC2)
    got = {r.transaction_id for r in warehouse.read_fact_table(spark, table).collect()}
    assert got == {"C", "N"}


def test_append_keeps_everything(spark, scratch):
    table = seeded(spark, scratch, [fact_row("A")])
    staged = staged_frame(spark, [(1, DEC1, fact_row("A")), (2, DEC2, fact_row("Z"))])
    assert jobs.append_staged_batch(spark, table, staged, DEC1) == 2


def test_create_table_if_absent(spark, scratch):
    table = f"{scratch}/new"
    assert warehouse.create_fact_table(spark, table)
    assert not warehouse.create_fact_table(spark, table)
    assert warehouse.read_fact_table(spark, table).count() == 0


def test_clustered_rewrite_keeps_rows_and_sorts_files(spark, scratch):
    rows = [
        fact_row(f"T{i}", f"{i}.00", date=dt.date(2024, 1 + i % 3, 1 + i % 27),
                 category=["Wire", "Card", "Ach"][i % 3])
        for i in range(60)
    ] + [fact_row("T0", "0.00", date=dt.date(2024, 1, 1), category="Wire")]
    table = seeded(spark, scratch, rows)
    before = rows_of(warehouse.read_fact_table(spark, table))
    warehouse.clustered_rewrite(spark, table, target_rows_per_file=10)
    after = warehouse.read_fact_table(spark, table)
    assert rows_of(after) == before
    files = after.select(F.input_file_name().alias("f"), "category", "date").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.category, r.date))
    for values in by_file.values():
        assert values == sorted(values)


def test_backfill_resumes_after_the_last_finished_date(spark, scratch):
    base = [fact_row("A", date=DEC1), fact_row("B", date=DEC2), fact_row("C", date=dt.date(2024, 12, 3))]
    staged = staged_frame(
        spark,
        [
            (1, DEC1, fact_row("S1", date=DEC2)),
            (2, DEC1, fact_row("S2", date=DEC1)),
            (3, DEC2, fact_row("S3", date=dt.date(2024, 12, 3))),
        ],
    )
    full = seeded(spark, f"{scratch}/full", base)
    progress = jobs.backfill_replay(spark, full, staged, f"{scratch}/full_progress")
    assert [r.run_date for r in progress.orderBy("run_date").collect()] == [DEC1, DEC2]
    expected = {r.transaction_id for r in warehouse.read_fact_table(spark, full).collect()}
    # S1 (dated Dec 2) is removed again by the Dec 2 run; C has no run date.
    assert expected == {"C", "S2", "S3"}
    # A stop after the first run date, then a restart.
    part = seeded(spark, f"{scratch}/part", base)
    jobs.daily_load_job(spark, part, staged, DEC1)
    first = spark.createDataFrame([(DEC1, 0, dt.datetime.now(dt.timezone.utc))], jobs.PROGRESS_SCHEMA)
    first.write.parquet(f"{scratch}/part_progress")
    jobs.backfill_replay(spark, part, staged, f"{scratch}/part_progress")
    assert rows_of(warehouse.read_fact_table(spark, part)) == rows_of(warehouse.read_fact_table(spark, full))


def test_failure_before_publish_leaves_the_table(spark, scratch):
    table = seeded(spark, scratch, [fact_row("A"), fact_row("B")])
    before = rows_of(warehouse.read_fact_table(spark, table))
    bad = staged_frame(spark, [(1, DEC1, fact_row("A"))]).withColumn(
        "amount", F.raise_error(F.lit("boom")).cast("decimal(18,2)")
    )
    with pytest.raises(Exception):
        warehouse.upsert_rows(spark, table, bad)
    assert rows_of(warehouse.read_fact_table(spark, table)) == before


def test_replay_in_one_pass_equals_reloads_one_by_one(spark, scratch, data_dir):
    fact = spark.read.parquet(f"{data_dir}/odd/fact_txn.parquet")
    staged = spark.read.parquet(f"{data_dir}/odd/txn_staged.parquet")
    dates = sorted(r[0] for r in staged.select("batch_date").distinct().collect())[:6]
    one = f"{scratch}/one"
    warehouse.append_rows(spark, one, fact)
    counts = warehouse.replay_dates(spark, one, staged, dates)
    seq = f"{scratch}/seq"
    warehouse.append_rows(spark, seq, fact)
    seq_counts = {d: jobs.daily_load_job(spark, seq, staged, d) for d in dates}
    assert counts == seq_counts
    assert rows_of(warehouse.read_fact_table(spark, one)) == rows_of(warehouse.read_fact_table(spark, seq))


def test_empty_upsert_changes_nothing(spark, scratch):
    table = seeded(spark, scratch, [fact_row("A"), fact_row(None, date=None)])
    before = rows_of(warehouse.read_fact_table(spark, table))
    assert warehouse.upsert_rows(spark, table, staged_frame(spark, [])) == 2
    assert rows_of(warehouse.read_fact_table(spark, table)) == before


def test_reload_moves_the_null_partition_row_out(spark, scratch):
    table = seeded(spark, scratch, [fact_row("X", date=None), fact_row("Y", date=DEC1)])
    batch = staged_frame(spark, [(1, DEC1, fact_row("X", date=DEC2))])
    warehouse.upsert_rows(spark, table, batch)
    got = {(r.transaction_id, r.date) for r in warehouse.read_fact_table(spark, table).collect()}
    assert got == {("X", DEC2), ("Y", DEC1)}


def test_a_large_table_is_written_by_many_tasks(spark):
    rows = fact_frame(spark, [fact_row(f"T{i:03d}") for i in range(100)])
    assert warehouse.clustered(rows, rows=8_000_000).rdd.getNumPartitions() == 8


def test_staging_writes_one_file_per_task_however_many_months(spark, scratch):
    rows = [fact_row(f"T{m}", date=dt.date(2024, m, 5)) for m in range(1, 13)]
    staged, parts, count = warehouse._stage(fact_frame(spark, rows).coalesce(1), f"{scratch}/staged")
    assert len(staged.inputFiles()) == 1
    assert len(parts) == count == 12
    assert rows_of(staged) == rows_of(fact_frame(spark, rows))


def test_an_appended_batch_is_sorted_by_many_tasks_however_it_is_stored(spark, scratch):
    rows = [fact_row(f"T{m}", date=dt.date(2024, m, 5)) for m in range(1, 13)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows are one task's work
    try:
        warehouse.append_rows(spark, f"{scratch}/fact", fact_frame(spark, rows).coalesce(1))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    appended = warehouse.read_fact_table(spark, f"{scratch}/fact")
    assert len({file.rpartition("/part-")[2].partition("-")[0] for file in appended.inputFiles() if "_month=" in file}) > 6
    assert rows_of(appended) == rows_of(fact_frame(spark, rows))
