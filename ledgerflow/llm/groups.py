"""Comparing the rows of a group with each other in tasks of bounded size.

A group of any size is dealt into tiles of about ``max_rows`` rows, and each pair of
tiles becomes a task's worth of work: no group is gathered whole, and every two rows
of a group meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def tiled(rows: DataFrame, key: str, identity: str, max_rows: int) -> DataFrame:
    """Add ``own`` (a row's tile), ``one`` and ``two`` (the pair of tiles it is compared in).

    Groups of up to ``max_rows`` rows are one tile. A larger group has more, chosen by a
    hash of ``identity``; its rows are repeated once per tile. Groups of one row are
    left to the comparison, which finds nothing in them.
    """
    large = rows.groupBy(key).count().where(F.col("count") > max_rows).select(F.col(key).alias("large key"), F.ceil(F.col("count") / max_rows).cast("int").alias("tiles")).checkpoint()
    found = large.count()
    if not found:
        return rows.select("*", *(F.lit(0).alias(c) for c in ("own", "one", "two")))
    if found <= MAX_BROADCAST_ROWS:
        large = F.broadcast(large)
    tiles = F.coalesce("tiles", F.lit(1))
    own = F.pmod(F.xxhash64(identity), tiles).cast("int")
    return (
        rows.join(large, F.col(key) == F.col("large key"), "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
        .drop("large key", "tiles", "other")
    )


def compare(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to runs of whole groups ``(key, one, two)``, in the order of these columns.

    ``work`` gets many small groups at once, and must tell them apart itself.
    """
    columns = [key, "one", "two"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = (batch[columns] == batch[columns].iloc[-1]).all(axis=1).to_numpy()
            begins = len(last) - int(last[::-1].cumprod().sum())  # of the group that may go on
            if begins == 0 and waiting and (waiting[-1][columns].iloc[-1] == batch[columns].iloc[0]).all():
                waiting.append(batch)
                continue
            yield work(pd.concat([*waiting, batch.iloc[:begins]], ignore_index=True)) if waiting or begins else pd.DataFrame()
            waiting = [batch.iloc[begins:]]
        if waiting:
            yield work(pd.concat(waiting, ignore_index=True))

    return rows.repartition(*columns).sortWithinPartitions(*columns).mapInPandas(run, schema)


def narrowed(vector: Column) -> list[Column]:
    """A vector of finite doubles in the smallest type that holds it exactly: ``bytes``, ``floats`` or ``doubles``.

    The other two are null. Vectors that meet many others are sent many times, so this
    saves most of what is shuffled.
    """
    whole = F.forall(vector, lambda x: (F.abs(x) <= 127) & (F.rint(x) == x))
    single = F.forall(vector, lambda x: x.cast("float").cast("double") == x)
    return [
        F.when(whole, vector.cast("array<tinyint>")).alias("bytes"),
        F.when(~whole & single, vector.cast("array<float>")).alias("floats"),
        F.when(~whole & ~single, vector).alias("doubles"),
    ]


def widened(rows: pd.DataFrame) -> np.ndarray:
    """The vectors that :func:`narrowed` sent, as one array of doubles."""
    vectors = rows["bytes"].where(rows["bytes"].notna(), rows["floats"].where(rows["floats"].notna(), rows["doubles"]))
    return np.stack(vectors.to_numpy()).astype(np.float64)
