"""Near-duplicate vectors by int8 tile products with rigorous error bounds.

Vectors of equal label are compared tile against tile. Each unit vector is rounded to
eight-bit integers, and the exact length of what rounding took away bounds how far an
integer product can be from the true cosine. Only pairs whose bound reaches the
threshold are computed again in double precision.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import Forest, components
from ledgerflow.llm.groups import compare, narrowed, tiled, widened

TILE = 8192
STRIP = 512
LEVELS = 127


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine_pairs(units: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine in double precision is at least ``threshold``."""

    def rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = np.abs(x).max(axis=1, keepdims=True) / LEVELS
        whole = np.rint(x / scale).astype(np.int8)
        return whole, scale[:, 0], np.linalg.norm(x - whole * scale, axis=1)

    # Integers of this size add up exactly in single precision up to a thousand dimensions.
    exact = np.float32 if units.shape[1] * LEVELS**2 < 1 << 24 else np.float64
    (a, scale_a, lost_a), (b, scale_b, lost_b) = rounded(units), rounded(others)
    right = b.astype(exact).T
    found = []
    for start in range(0, len(a), STRIP):
        strip = slice(start, start + STRIP)
        product = (a[strip].astype(exact) @ right) * scale_a[strip, None] * scale_b
        # |x.y - x'.y'| <= |x'| |y - y'| + |x - x'| |y|, with |x'| <= 1 + |x - x'| and |y| = 1
        bound = (1 + lost_a[strip, None]) * lost_b + lost_a[strip, None] + 1e-6
        i, j = np.nonzero(product + bound >= threshold)
        for part in range(0, len(i), 1 << 16):
            x, y = i[part : part + (1 << 16)] + start, j[part : part + (1 << 16)]
            close = np.einsum("nd,nd->n", units[x], others[y]) >= threshold
            found.append((x[close], y[close]))
    if not found:
        return np.empty(0, np.intp), np.empty(0, np.intp)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Two vectors link if their labels are equal and not null, their lengths are equal
    and their cosine is at least ``threshold``. ``n_links`` counts the other vectors a
    vector links with directly; ``component_id`` is the smallest ``vec_id`` it reaches,
    its own included, and ``kept`` marks that vector. Vectors without a direction, see
    :func:`is_usable`, link with nothing. Equal vectors are compared once, with their number.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), "label")
    usable = rows.where(F.col("label").isNotNull() & is_usable(F.col("vector")))
    # The number of copies travels with their least id, so no group of copies is ever gathered.
    distinct = (
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("group", F.struct("label", F.size("vector")).cast("string"))
        .checkpoint()
    )

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for (_, one, two), tile in batch.groupby(["group", "one", "two"], sort=False):
            units = widened(tile)
            largest = np.abs(units).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
            units = units / largest
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            nodes, copies, own = (tile[c].to_numpy() for c in ("node", "copies", "own"))
            left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
            x, y = cosine_pairs(units[left], units[right], threshold)
            x, y = left[x], right[y]
            if one == two:
                x, y = x[x < y], y[x < y]
            forest = Forest(len(tile))
            forest.link(x, y)
            links = np.bincount(x, copies[y], len(tile)) + np.bincount(y, copies[x], len(tile))
            at = np.flatnonzero(links)
            parts.append(pd.DataFrame({"node": nodes[at], "links": links[at].astype(np.int64), "b": nodes[forest.roots[at]]}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=["node", "links", "b"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    sent = distinct.select("group", "node", "copies", *narrowed(F.col("vector")))
    found = compare(tiled(sent, "group", "node", TILE), "group", link, f"node {kind}, links long, b {kind}").checkpoint()
    reached = components(found.select(F.col("node").alias("a"), "b"))
    classes = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(reached, "node", "left")
        .select(
            F.col("label").alias("its label"), F.col("vector").alias("its vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(classes, (rows.label == classes["its label"]) & (rows.vector == classes["its vector"]), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
