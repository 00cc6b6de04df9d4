"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import diff, duck, duck_rows, spark_rows
from ledgerflow import queries
from ledgerflow.reference_sql import reference_queries

SQL = reference_queries()
NAMES = sorted(n for n in SQL if hasattr(queries, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "txn_raw.parquet")):
        pytest.skip(f"no project tables in {request.param}")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, name):
    got = spark_rows(getattr(queries, name)(spark, folder))
    want = duck_rows(duck(folder), SQL[name])
    assert got == want, diff(got, want)


def test_every_reference_sql_has_a_query():
    assert len(NAMES) == len(SQL)
