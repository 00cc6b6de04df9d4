"""Periodic runs against a search of every period; all texts are made up for the tests."""

import random

import numpy as np

from ledgerflow.llm.periodic_runs import SuffixTree, collapse_runs, text_runs


def runs_by_search(words, min_words):
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                part = words[start : start + length]
                smaller = any(part[q:] == part[: length - q] for q in range(1, period))
                if length >= max(min_words, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for case in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(50))]
        if case % 2 and words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = words[:start] + (words[start : start + period] * 50)[: len(words) - start]
        for least in (2, 7, 12):
            assert text_runs(words, least) == runs_by_search(words, least)


def test_suffixes_share_what_comparing_them_gives():
    rng = random.Random(6)
    words = [rng.randint(1, 2) for _ in range(80)]
    tree = SuffixTree(words)
    pairs = [(a, b) for a in range(81) for b in range(81) if a != b]
    want = [next((k for k in range(81) if words[a + k : a + k + 1] != words[b + k : b + k + 1] or max(a, b) + k >= 80), 0) for a, b in pairs]
    assert tree.common(*np.array(pairs).T).tolist() == want


def test_one_period_of_each_run_is_left(spark):
    rows = [
        (1, "so it goes\t" * 5 + "and ends", "x"),
        (2, "no word of this text comes twice in a row at all , not one", "x"),
        (3, None, None),
        (4, "", "x"),
        (5, "ha " * 100_000, "x"),
        (5, "ha " * 100_000, "x"),
        (6, "ha " * 11, "x"),
        (7, "a b c d " * 6, "x"),  # only ASCII white space parts words
    ]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.text) for r in found)
    assert got == [
        (1, [(0, 15, 3)], "so it goes and ends"),
        (2, [], rows[1][1]),
        (3, [], ""),
        (4, [], ""),
        (5, [(0, 100_000, 1)], "ha"),
        (5, [(0, 100_000, 1)], "ha"),
        (6, [], " ".join(["ha"] * 11)),
        (7, [(0, 12, 2)], "a b c d"),
    ]


def test_an_empty_table_has_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
