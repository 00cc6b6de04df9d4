"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, each described by its mean and deviation. For two
vectors, the squared differences of these figures add up to a lower bound of their
squared distance, and with their lengths to an upper bound of their inner product.
Few long segments give a cheap, loose bound, more and shorter ones a closer one.
Candidates that some bound keeps out of a query's best ``k`` are dropped; only the
others are computed exactly.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.groups import compare, narrowed, widened

SEGMENTS = (4, 16, 32)
PROBES = 16  # times k: candidates computed first at each level, to know what scores to reach
FEW = 0.05  # share of the pairs
QUERY_BLOCK, CANDIDATE_BLOCK, STRIP = 16_384, 16_384, 64


def segment_statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of near-equal segments, each times the root of the segment's length.

    The product of two such rows is at least the inner product of the vectors.
    """
    parts = np.array_split(rows, min(segments, rows.shape[1]), axis=1)
    roots = [np.sqrt(p.shape[1]) for p in parts]
    return np.hstack([np.stack([f(p, axis=1) * r for p, r in zip(parts, roots, strict=True)], axis=1) for f in (np.mean, np.std)])


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores; of equal ones, the first."""
    if len(scores) <= k:
        return np.flatnonzero(scores > -np.inf)
    least = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > least)
    ties = np.flatnonzero(scores == least)[: k - len(above)] if least > -np.inf else above[:0]
    return np.concatenate([above, ties])


def prune(queries: np.ndarray, rows: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], possible: np.ndarray, k: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the candidates that some query still needs, and which query needs which of them.

    A candidate stays for a query unless a level's bound keeps it out of the query's best
    ``k``. Every level first computes its most promising candidates, so that later
    bounds have a higher score to reach. ``possible`` marks the pairs to begin with.
    """
    alive, reach = np.arange(len(rows)), np.full(len(queries), -np.inf)
    for ours, theirs in levels:
        bound = np.where(possible, ours @ theirs[alive].T, -np.inf)
        if len(alive) > PROBES * k:
            first = np.argpartition(-bound, PROBES * k, axis=1)[:, : PROBES * k]
            scores = np.einsum("qd,qpd->qp", queries, rows[alive[first]])
            scores[~np.take_along_axis(possible, first, axis=1)] = -np.inf
            reach = np.maximum(reach, np.partition(scores, -k, axis=1)[:, -k])
        possible = possible & (bound + slack >= reach[:, None])
        needed = possible.any(axis=0)
        alive, possible = alive[needed], possible[:, needed]
    return alive, possible


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's best ``k`` of the given candidates; ``ids`` ascend."""
    levels = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in SEGMENTS]
    order = np.lexsort(levels[0][0].T)  # like queries share candidates, so they go together
    slack = 1e-9 * np.linalg.norm(queries, axis=1).max() * np.linalg.norm(rows, axis=1).max()
    found = []
    for start in range(0, len(order), STRIP):
        strip = order[start : start + STRIP]
        others = query_ids[strip][:, None] != ids
        alive, possible = prune(queries[strip], rows, [(ours[strip], theirs) for ours, theirs in levels], others, k, slack)
        # One product for all queries costs less than picking each one's candidates, unless few are left.
        together = queries[strip] @ rows[alive].T if np.count_nonzero(possible) > FEW * possible.size else None
        for i, query in enumerate(strip):
            left = np.flatnonzero(possible[i])
            scores = rows[alive[left]] @ queries[query] if together is None else together[i, left]
            at = best(scores, k)
            found.append((np.full(len(at), query_ids[query]), ids[alive[left[at]]], scores[at]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` greatest inner products of each query.

    Queries are the rows of ``vectors(vec_id, embedding)`` where ``is_query`` holds;
    candidates are all rows with another ``vec_id``. Equal scores go by ``vec_id``. Rows
    with a null id, and vectors that are null, empty or hold null or non-finite
    components take no part; vectors of different lengths never meet. Scores are exact
    where they are whole numbers below 2**53.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.col("embedding").cast("array<double>")
    rows = (
        vectors.select("vec_id", vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & (F.size("vector") > 0))
        .select("vec_id", "asks", F.size("vector").alias("size"), *narrowed(F.col("vector")))
    )
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = -(-counts["all"] // CANDIDATE_BLOCK) or 1, -(-counts["asking"] // QUERY_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = rows.where("asks").select("*", block(query_blocks).alias("one")).select("*", every(blocks).alias("two")).unionByName(
        rows.withColumn("asks", F.lit(False)).select("*", block(blocks).alias("two")).select("*", every(query_blocks).alias("one"))
    )

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for _, group in batch.groupby(["size", "one", "two"], sort=False):
            asks = group["asks"].to_numpy(bool)
            queries, others = group[asks], group[~asks].sort_values("vec_id")
            if len(queries) and len(others):
                parts.append(search_block(queries["vec_id"].to_numpy(), widened(queries), others["vec_id"].to_numpy(), widened(others), k))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = compare(met, "size", search, f"query_id {kind}, vec_id {kind}, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
