"""Shared helpers: bounded training samples, held-out marks and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split of rows."""
    return F.crc32(F.col(column).cast("string")) % modulus


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_documents: int) -> DataFrame:
    """Texts with their 0/1 ``label``: ``(doc_id, text, label)``.

    At most ``max_documents`` labelled ids are taken, in the order of a hash of the
    id, so the sample is repeatable and its broadcast has a fixed bound. Null labels
    are left out; an id labelled twice counts once, with its greater label. A null
    text is empty.
    """
    sample = (
        labels.select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & F.col("sample_id").isNotNull())
        .orderBy(F.xxhash64("sample_id"), "sample_id")
        .limit(max_documents)
        .groupBy("sample_id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), texts.doc_id == sample.sample_id).select("doc_id", "text", "label")


def runs(texts: Sequence[str | None], characters: int = 1 << 20) -> Iterator[list[str]]:
    """Cut a batch into runs of about ``characters`` characters; a null is an empty text.

    Every text stays whole, so a run is longer than that only where one text is.
    """
    run: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > characters:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run
