from pyspark.sql import functions as F

from ledgerflow.operators.faults import dense_sequence, inject_faults, shuffled


def test_exact_fault_counts_and_partition_independence(spark, data_dir):
    fact = spark.read.parquet(f"{data_dir}/sf0.001/fact_txn.parquet")
    n = fact.count()
    out = inject_faults(fact, seed=7)
    rows = out.collect()
    assert len(rows) == n + int(0.03 * n)
    assert sorted(r.ingest_seq for r in rows) == list(range(len(rows)))
    assert 0 < fact.where(F.col("merchant").isNull()).count() < int(0.04 * n)
    assert sum(r.merchant is None for r in rows) == int(0.04 * n)
    assert sum(r.category is None for r in rows) == int(0.02 * n)
    assert sum(r.amount < 0 for r in rows) == int(0.01 * n)
    again = inject_faults(fact.repartition(5), seed=7)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_picks_hold_for_ten_billion_rows(spark):
    n = 10**10
    last = spark.range(n - 100, n).select(shuffled(F.col("id"), n, 42, 1).alias("place")).collect()
    assert len({r.place for r in last}) == 100
    assert all(0 <= r.place < n for r in last)


def test_dense_sequence_numbers_every_row_once(spark):
    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    seq = dense_sequence(df.repartition(9), [F.col("v"), F.col("id")]).collect()
    assert sorted(r.ingest_seq for r in seq) == list(range(1000))
    first = min(seq, key=lambda r: r.ingest_seq)
    assert (first.v, first.id) == (0, 0)
