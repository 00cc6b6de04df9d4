"""Mixes of sources; all documents are made up for the tests."""

import itertools
import random

import pytest

from ledgerflow.llm.source_mix import mix_sources, route, source_targets

SCHEMA = "doc_id long, sources array<string>, text string, size string"


def test_targets_stop_at_three_times_the_size():
    sizes = {"b": 10, "a": 1000, None: 500, "c": 0}
    # By weight 5, 2, 1, 5 of 1510 words: b may give 30 and c nothing, the rest is shared 5 to 5.
    assert source_targets(sizes, (5, 2, 1)) == {"a": 740.0, "b": 30.0, "c": 0.0, None: 740.0}
    assert source_targets({}, (1,)) == {}


def test_flow_costs_as_little_as_any():
    rng = random.Random(2)
    for _ in range(40):
        patterns = {p: rng.randint(0, 3) for p in [("a",), ("a", "b"), ("b", "c"), ("c",)]}
        quotas = {s: rng.randint(0, 6) for s in "abc"}
        found = route(patterns, quotas)
        best = {}
        for shares in itertools.product(*[[(x, y) for x in range(3 * n + 1) for y in range(3 * n + 1 - x if len(p) > 1 else 1)] for p, n in patterns.items()]):
            given = dict.fromkeys("abc", 0)
            for p, share in zip(patterns, shares, strict=True):
                for s, n in zip(p, share, strict=False):
                    given[s] += n
            if all(given[s] <= quotas[s] for s in "abc"):
                total = sum(given.values())
                cost = sum(sum(1 + k // n for k in range(sum(share))) for n, share in zip(patterns.values(), shares, strict=True) if n)
                best[total] = min(cost, best.get(total, cost))
        cost = sum(sum(1 + k // n for k in range(sum(found[p]))) for p, n in patterns.items() if n)
        total = sum(map(sum, found.values()))
        assert (total, cost) == (max(best), best[max(best)])


def test_sources_reach_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([["hot"], ["hot"], ["cold"], ["hot", "cold"], ["rare"] if i < 60 else ["hot"], [None]]), "w " * rng.randint(1, 30), "x") for i in range(2000)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), weights=(5, 2, 1)).collect()
    assert sorted(r.doc_id for r in found) == list(range(2000))
    taken, targets = {}, {}
    for r in found:
        assert sum(r.uses) <= 3 and min(r.uses) >= 0
        for source, target, uses in zip(r.sources, r.targets, r.uses, strict=True):
            taken[source] = taken.get(source, 0) + uses * r.size
            targets[source] = target
    assert set(taken) == {"hot", "cold", "rare", None}
    for source, target in targets.items():
        assert target - 31 < taken[source] <= target
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), weights=(5, 2, 1)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_odd_documents(spark):
    rows = [(1, None, "a b", None), (2, [], "a", None), (3, ["s"], None, None), (4, ["s", "s"], "a b c", None), (4, ["s", "s"], "a b c", None), (None, ["s"], "d", None)]
    found = sorted(((r.doc_id or 0, r.size, r.sources, r.uses) for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found[1:3] == [(1, 2, [], []), (2, 1, [], [])]
    assert sum(r[1] * sum(r[3]) for r in found) == 7 and len(found) == 6
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_too_many_sets_of_sources_are_an_error(spark):
    rows = [(i, [str(i)], "a", None) for i in range(5)]
    with pytest.raises(ValueError, match="more than 4"):
        mix_sources(spark.createDataFrame(rows, SCHEMA), max_patterns=4)
