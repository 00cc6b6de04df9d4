"""Operators on vectors against brute force, on small vectors made for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import vector_duplicates, vector_search
from ledgerflow.llm.groups import narrowed, widened
from ledgerflow.llm.vector_duplicates import near_duplicate_vectors
from ledgerflow.llm.vector_search import nearest, prune, search_block, segment_statistics

SCHEMA = "vec_id long, embedding array<double>, label int"
ODD = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan"), 1.0], 1), (903, [0.0] * 8, 1), (904, [1.0] * 8, None), (905, [], 1)]


def vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    rows = np.vstack([base, base + rng.normal(0, 0.15, base.shape), base[:5], base[:5]])
    return [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]


@pytest.mark.parametrize("tile", [vector_duplicates.TILE, 9])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    rows = vectors()
    out = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + ODD, SCHEMA)).collect()}
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(axis=1))
    assert [(out[i].n_links, out[i].component_id) for i in range(len(rows))] == list(zip(near.sum(axis=1), group, strict=True))
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i, *_ in ODD)


@pytest.mark.parametrize("block", [vector_search.CANDIDATE_BLOCK, 11])
def test_nearest_equals_brute_force_with_ties(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rows = [(i, np.floor(np.array(v) * 3).tolist(), label) for i, v, label in vectors()]
    out = nearest(spark.createDataFrame(rows + ODD[:3], SCHEMA), F.col("vec_id") % 7 == 0, 5).collect()
    x = np.array([v for _, v, _ in rows])
    for query in range(0, len(rows), 7):
        scores = [(-float(x[query] @ x[i]), i) for i in range(len(rows)) if i != query]
        got = sorted((r.rank, r.vec_id, r.score) for r in out if r.query_id == query)
        assert got == [(n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]


@pytest.mark.parametrize(("smooth", "most"), [(True, 0.1), (False, 0.7)])
def test_bounds_drop_candidates_but_no_neighbour(smooth, most):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(4000, 64))
    rows = np.rint(20 * (rows.cumsum(axis=1) if smooth else rows))
    ids, asking = np.arange(len(rows)), np.arange(0, 4000, 100)
    levels = [(segment_statistics(rows[asking], n), segment_statistics(rows, n)) for n in vector_search.SEGMENTS]
    _, possible = prune(rows[asking], rows, levels, asking[:, None] != ids, 5, 1e-3)
    assert possible.sum() < most * len(asking) * len(rows)
    scores = rows[asking] @ rows.T
    scores[np.arange(len(asking)), asking] = -np.inf
    found = search_block(asking, rows[asking], ids, rows, 5)
    got = {(r.query_id, r.vec_id, r.score) for r in found.itertuples()}
    assert got == {(q, i, row[i]) for q, row in zip(asking, scores, strict=True) for i in np.lexsort((ids, -row))[:5]}


def test_vectors_travel_in_the_smallest_exact_type(spark):
    rows = [[1.0, -127.0], [128.0, 0.5], [0.1, 1e300], [0.0, -0.0]]
    sent = spark.createDataFrame([(v,) for v in rows], "v array<double>").select(*narrowed(F.col("v"))).toPandas()
    assert sent.notna().to_numpy().tolist() == [[True, False, False], [False, True, False], [False, False, True], [True, False, False]]
    assert widened(sent).tolist() == rows


def test_tables_without_usable_vectors(spark):
    for rows in ([], ODD[:3]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert nearest(table, F.lit(True)).count() == 0
        assert near_duplicate_vectors(table).where("kept and n_links = 0").count() == len(rows)
