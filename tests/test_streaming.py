import datetime as dt
from decimal import Decimal

from ledgerflow.operators import cleaning, reports
from ledgerflow.plans import warehouse
from ledgerflow.schema import RAW_LINE_SCHEMA, STAGED_SCHEMA
from ledgerflow.streaming import jobs as streams
from rows import fact_frame, fact_row, raw_line, staged_frame


def land(spark, folder, frames):
    """Write each frame as one file, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for i, df in enumerate(frames):
        path = f"{folder}/f{i:03d}"
        df.coalesce(1).write.parquet(path)
        root = jvm.org.apache.hadoop.fs.Path(path)
        fs = root.getFileSystem(conf)
        for status in fs.listStatus(root):
            if status.getPath().getName().startswith("part-"):
                fs.setTimes(status.getPath(), 1_700_000_000_000 + i * 1000, -1)
    return folder


def raw_batches(spark):
    day1, day2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    first = [
        raw_line("A", "-5.00", batch=day1, line=2),
        raw_line("B", "5.00", batch=day1, line=3, category="card payment"),
        raw_line("B", "6.00", batch=day1, line=4),
        raw_line(None, "7.00", batch=day1, line=5),
    ]
    second = [
        raw_line("A", "5.00", batch=day2, line=2),
        raw_line("C", "8.00", batch=day2, line=3, status=" COMPLETED "),
        raw_line(None, "9.00", batch=day2, line=4),
        raw_line("C", "8.00", batch=day2, line=3, status=" COMPLETED "),
    ]
    return [spark.createDataFrame(first, RAW_LINE_SCHEMA), spark.createDataFrame(second, RAW_LINE_SCHEMA)]


def test_clean_stream_emits_each_id_once_and_restarts_cleanly(spark, scratch):
    frames = raw_batches(spark)
    src = land(spark, f"{scratch}/src", [frames[0]])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    streams.stream_clean_ingest(spark, f"{src}/*", out, ckpt)
    land(spark, f"{scratch}/src", [])
    frames[1].coalesce(1).write.parquet(f"{src}/f001")
    streams.stream_clean_ingest(spark, f"{src}/*", out, ckpt)
    got = sorted((r.transaction_id or "", r.amount) for r in streams.cleaned_stream_rows(spark, out).collect())
    batch = cleaning.clean_transactions(frames[0].unionByName(frames[1]))
    want = sorted((r.transaction_id or "", r.amount) for r in batch.collect())
    assert got == want
    # A restart with nothing new neither repeats nor loses output.
    streams.stream_clean_ingest(spark, f"{src}/*", out, ckpt)
    assert streams.cleaned_stream_rows(spark, out).count() == len(want)


def test_category_totals_and_quality_match_batch(spark, scratch):
    frames = raw_batches(spark)
    src = land(spark, f"{scratch}/src", frames)
    streams.stream_clean_ingest(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/c1")
    streams.stream_category_totals(spark, f"{scratch}/out", f"{scratch}/totals", f"{scratch}/c2")
    got = sorted(tuple(r) for r in streams.latest_totals(spark, f"{scratch}/totals").collect())
    batch = reports.category_summary(cleaning.clean_transactions(frames[0].unionByName(frames[1])))
    assert got == sorted(tuple(r) for r in batch.collect())
    streams.stream_raw_quality(spark, f"{src}/*", f"{scratch}/q", f"{scratch}/c3")
    from ledgerflow.operators import quality

    got_q = sorted(tuple(r) for r in streams.latest_quality_profile(spark, f"{scratch}/q")
                   .select(*quality.raw_quality_profile(frames[0]).columns).collect())
    want_q = sorted(tuple(r) for r in quality.raw_quality_profile(frames[0].unionByName(frames[1])).collect())
    assert got_q == want_q


def test_stream_upsert_matches_one_batch_upsert(spark, scratch):
    base = [fact_row("A"), fact_row("B")]
    staged_rows = [
        (1, dt.date(2024, 12, 1), fact_row("A", "2.00")),
        (2, dt.date(2024, 12, 1), fact_row("C", "3.00")),
        (3, dt.date(2024, 12, 2), fact_row("A", "4.00")),
    ]
    staged = staged_frame(spark, staged_rows)
    one = f"{scratch}/one"
    warehouse.append_rows(spark, one, fact_frame(spark, base))
    warehouse.upsert_rows(spark, one, staged)
    many = f"{scratch}/many"
    warehouse.append_rows(spark, many, fact_frame(spark, base))
    src = land(spark, f"{scratch}/src", [
        spark.createDataFrame([(s, b, *f) for s, b, f in staged_rows[:2]], STAGED_SCHEMA),
        spark.createDataFrame([(s, b, *f) for s, b, f in staged_rows[2:]], STAGED_SCHEMA),
    ])
    streams.stream_upsert_fact(spark, f"{src}/*", many, f"{scratch}/ckpt")
    a = sorted(tuple(r) for r in warehouse.read_fact_table(spark, one).collect())
    b = sorted(tuple(r) for r in warehouse.read_fact_table(spark, many).collect())
    assert a == b
    assert {(r[0], r[4]) for r in b} == {
        ("A", Decimal("4.00")), ("B", Decimal("100.00")), ("C", Decimal("3.00"))}


def test_line_that_arrives_late_does_not_emit_an_id_again(spark, scratch):
    day1, day2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    src = land(spark, f"{scratch}/src", [
        spark.createDataFrame([raw_line("A", "5.00", batch=day2)], RAW_LINE_SCHEMA),
        spark.createDataFrame([raw_line("A", "9.00", batch=day1)], RAW_LINE_SCHEMA),
    ])
    streams.stream_clean_ingest(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    assert [r.amount for r in streams.cleaned_stream_rows(spark, f"{scratch}/out").collect()] == [Decimal("5.00")]


def test_totals_count_an_epoch_written_again_once(spark, scratch):
    out, totals, ckpt = f"{scratch}/out", f"{scratch}/totals", f"{scratch}/ckpt"
    for _ in range(2):
        fact_frame(spark, [fact_row("A", "5.00")]).write.mode("overwrite").parquet(f"{out}/rows/epoch=0")
        streams.stream_category_totals(spark, out, totals, ckpt)
        row = streams.latest_totals(spark, totals).first()
        assert (row.transaction_count, row.total_volume) == (1, Decimal("5.00"))


def test_totals_sum_an_epoch_once_however_its_files_are_spread(spark, scratch, monkeypatch):
    out, totals = f"{scratch}/out", f"{scratch}/totals"
    rows = fact_frame(spark, [fact_row(f"T{i}", "5.00") for i in range(6)])
    rows.repartition(3, "transaction_id").write.option("maxRecordsPerFile", 1).parquet(f"{out}/rows/epoch=0")
    summed, epoch_sums = [], streams.epoch_sums
    monkeypatch.setattr(streams, "epoch_sums", lambda df: summed.append(1) or epoch_sums(df))
    streams.stream_category_totals(spark, out, totals, f"{scratch}/ckpt", max_files_per_trigger=2)
    row = streams.latest_totals(spark, totals).first()
    assert (row.transaction_count, row.total_volume) == (6, Decimal("30.00"))
    assert len(summed) == 1


def test_ids_seen_are_kept_on_disk_and_the_session_keeps_its_settings(spark, scratch):
    before = spark.conf.get(streams.STATE_PROVIDER, None)
    src = land(spark, f"{scratch}/src", raw_batches(spark)[:1])
    query = streams.stream_clean_ingest(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ckpt")
    assert "rocksdb" in str(query.lastProgress["stateOperators"][0]["customMetrics"]).lower()
    assert spark.conf.get(streams.STATE_PROVIDER, None) == before
