"""SQL reports over the fact table, and the table in buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import bucketed, warehouse
from ledgerflow.plans.sql_reports import query_fact_table
from rows import fact_frame, fact_row

ROWS = [
    fact_row("A", "1.00", date=dt.date(2024, 11, 1), account="ACC1"),
    fact_row("B", "2.00", date=dt.date(2024, 12, 1), account="ACC1", fee=None),
    fact_row("C", "4.00", date=dt.date(2024, 12, 1), account=None, fee=None),
    fact_row("D", "8.00", date=dt.date(2024, 3, 1), account="x' OR '1'='1"),
]


@pytest.fixture()
def fact(spark, scratch):
    warehouse.append_rows(spark, f"{scratch}/fact", fact_frame(spark, ROWS))
    return warehouse.read_fact_table(spark, f"{scratch}/fact")


def test_statement_of_a_quarter(fact):
    got = {(r.account_id, r.transaction_count, str(r.total_volume), str(r.total_fees)) for r in query_fact_table(fact).collect()}
    assert got == {("ACC1", 2, "3.00", "1.00"), (None, 1, "4.00", "None")}


def test_values_are_never_read_as_sql(fact):
    sql = "SELECT transaction_id FROM fact_transactions WHERE account_id = :account -- the account"
    assert [r[0] for r in query_fact_table(fact, sql, {"account": "x' OR '1'='1"}).collect()] == ["D"]
    with pytest.raises(Exception, match="UNBOUND_SQL_PARAMETER"):
        query_fact_table(fact, sql, {})
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        query_fact_table(fact, "DROP VIEW fact_transactions", {})


def test_bound_values_prune_partitions_and_views_of_the_name_stay(spark, fact):
    spark.range(3).createOrReplaceTempView("fact_transactions")
    found = query_fact_table(fact, "WITH months AS (SELECT * FROM fact_transactions WHERE transaction_month = :month) SELECT transaction_id FROM months ORDER BY 1;", {"month": 12})
    assert [r[0] for r in found.collect()] == ["B", "C"]
    assert found.select(F.input_file_name()).distinct().count() == 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "transaction_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert spark.table("fact_transactions").count() == 3
    spark.catalog.dropTempView("fact_transactions")


def test_buckets_hold_whole_ids_and_join_without_a_shuffle(spark, scratch):
    rows = fact_frame(spark, [fact_row(f"T{i % 900}" if i % 3 else None, f"{i}.00") for i in range(1, 1800)])
    assert bucketed.bucketed_rewrite(spark, rows, "by_id", scratch, buckets=8, rows_per_file=50) == 1799
    table = bucketed.with_buckets(spark.table("by_id"), 8)
    files = table.select("transaction_id", "bucket", F.regexp_extract(F.input_file_name(), r"_(\d+)\.c\d+", 1).cast("int").alias("file")).collect()
    assert all(r.bucket == r.file for r in files)
    first = {r.transaction_id: r.bucket for r in files}
    assert sorted(map(str, table.drop("bucket").collect())) == sorted(map(str, rows.collect()))
    # Another rewrite, of fewer rows, replaces the first and keeps every id where it was.
    assert bucketed.bucketed_rewrite(spark, rows.where("amount < 500"), "by_id", scratch, buckets=8) == 499
    assert all(first[r.transaction_id] == r.bucket for r in bucketed.with_buckets(spark.table("by_id"), 8).collect())
    ids = spark.createDataFrame([(f"T{i}",) for i in range(50)], "transaction_id string")
    joined = spark.table("by_id").hint("merge").join(ids.hint("merge"), "transaction_id")
    assert joined.count() > 0
    assert joined._jdf.queryExecution().sparkPlan() and joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange") == 1
