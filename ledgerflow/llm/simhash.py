"""Near-duplicate texts by SimHash fingerprints and a byte-position index.

Two 64-bit fingerprints that differ in at most three bits share at least five of
their eight bytes at the same positions, so three of them lie in the same half. The
index lists fingerprints by three bytes of a half and their positions. Fingerprints
that meet in a list are tallied: only pairs that share the guaranteed number of
positional bytes are compared bit by bit.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerflow.llm.components import Forest, components
from ledgerflow.llm.groups import compare, tiled
from ledgerflow.llm.samples import runs

SEED = 42
BYTES = 8
LISTED = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
MAX_BITS = 3  # more differing bits could leave no listed three bytes intact
MAX_LIST = 4096
MAX_PENDING = 1_000_000


def shingle_hashes(text: str, length: int) -> list[int]:
    """XXH64 of each run of ``length`` words, repeats included; of all words if there are fewer."""
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) < length:
        return [xxh64_intdigest(b" ".join(words), SEED)] if words else []
    join = b" ".join
    return [xxh64_intdigest(join(s), SEED) for s in zip(*(words[i:] for i in range(length)), strict=False)]


def fingerprints(texts: list[str], length: int) -> np.ndarray:
    """Signed 64-bit fingerprints: a bit is 1 if it is set in over half the shingle hashes."""
    hashes = [shingle_hashes(t, length) for t in texts]
    counts = np.array([len(h) for h in hashes])
    found = np.zeros(len(texts), np.uint64)
    if counts.any():
        bits = np.unpackbits(np.array([h for row in hashes for h in row], "<u8").view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        filled = counts > 0
        first = (np.cumsum(counts) - counts)[filled]
        set_bits = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        majority = 2 * set_bits > counts[filled][:, None]
        found[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return found.view(np.int64)


def fingerprint_of(text: Column, length: int = 3) -> Column:
    """Fingerprint of a whole text; a text that is null or has no word has fingerprint zero."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [fingerprints(run, length) for run in runs(batch)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0, np.int64))

    return fingerprint.asNondeterministic()(text)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect the same ``node`` values as all pairs within ``max_bits`` do.

    ``prints(fingerprint, node)`` holds each fingerprint once. Each compared list gives at
    most one link per fingerprint, so groups of near copies stay small.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))
    entries = [sum((byte(i) * (1 << 8 * k) for k, i in enumerate(places)), F.lit(n << 24)) for n, places in enumerate(LISTED)]
    listed = prints.select("fingerprint", "node", F.explode(F.array(*entries)).alias("entry"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        group = (rows[["entry", "one", "two"]].diff().fillna(0) != 0).any(axis=1).cumsum().to_numpy()
        prints, nodes = rows["fingerprint"].to_numpy(np.int64), rows["node"].to_numpy()
        forest, pending, waiting = Forest(len(rows)), [], 0
        near = np.arange(len(rows))
        step = 0
        while len(near):
            step += 1
            near = near[near + step < len(rows)]
            near = near[group[near] == group[near + step]]
            differ = prints[near] ^ prints[near + step]
            shared = (np.ascontiguousarray(differ).view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            likely = np.flatnonzero(shared >= BYTES - max_bits)
            close = near[likely[np.bitwise_count(differ[likely].view(np.uint64)) <= max_bits]]
            pending.append((close, close + step))
            waiting += len(close)
            if waiting > MAX_PENDING or not len(near):
                forest.link(*map(np.concatenate, zip(*pending, strict=True)))
                pending, waiting = [], 0
        linked = np.flatnonzero(forest.roots != np.arange(len(rows)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[forest.roots[linked]]})

    kind = prints.schema["node"].dataType.simpleString()
    return compare(tiled(listed, "entry", "fingerprint", MAX_LIST), "entry", link, f"a {kind}, b {kind}")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Texts link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own
    included. The fingerprint is written as 16 hexadecimal digits.
    """
    marked = documents.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    found = components(fingerprint_links(prints, max_bits))
    classes = prints.join(found, "node", "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(classes, marked.fingerprint == classes["print"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``documents`` whose ``doc_id``, a whole number, is the smallest of their near-duplicate group.

    Columns stay as they are, whatever their names. A row without ``doc_id`` stands for its
    group where no row has one; of equal texts without ids one row stays.
    """
    unnamed = F.col("doc_id").isNull()
    # Above all real ids, and the same for equal texts.
    stand_in = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 3)
    named = documents.withColumn("group name", F.coalesce(F.col("doc_id").cast("long"), stand_in))
    groups = near_duplicates(named.select(F.col("group name").alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept name")).distinct().checkpoint()
    kept = named.join(first, F.col("group name") == F.col("kept name"), "left_semi")
    return kept.where(~unnamed).unionByName(kept.where(unnamed).dropDuplicates(["group name"])).drop("group name")
