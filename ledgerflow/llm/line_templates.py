"""Recurring lines, found with a fixed-depth tree of line templates.

A line goes down the tree by its number of tokens and its first tokens; digits are a
variable field everywhere. Below that, a longer line belongs to its own wording and to
four generalised templates, each of which leaves one quarter of the remaining tokens
open. A template that many documents hold in different surroundings is boilerplate, and
its lines are dropped. The surroundings of a line are the nearest lines that few
documents hold, so each line of a fixed header or footer is seen beside the varied texts
it was added to. Copies of one document, edited ones too, have few or no lines of their
own; they count as one surrounding, and what they share stays, since dropping it would
lose the text.

Everything is a DataFrame expression; lines travel as hashes, and a text is moved once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEADING = 2
QUARTERS = 4
END_TOKENS = 8
MIN_GENERALISED_TOKENS = 8
MAX_BROADCAST_TEMPLATES = 200_000
OWN_SHARE = 0.25  # of a document's lines; with fewer of its own it is a copy


def _digests(tokens: Column) -> Column:
    """What a line's templates are made of: its number of tokens, and a hash of its branch and of each quarter."""
    count = F.size(tokens)
    width = F.ceil((count - LEADING) / QUARTERS).cast("int")
    parts = [F.slice(tokens, 1, LEADING), *(F.slice(tokens, LEADING + 1 + i * width, width) for i in range(QUARTERS))]
    hashes = F.when(count >= MIN_GENERALISED_TOKENS, F.array(*map(F.xxhash64, parts))).otherwise(F.array(F.xxhash64(tokens)))
    return F.struct(count.alias("count"), (F.get(tokens, F.lit(0)) != "").alias("filled"), hashes.alias("parts"), _ends(tokens).alias("ends"))


def _templates(line: Column) -> Column:
    """Hashes of every template that a line belongs to, its own wording first."""
    own = F.xxhash64(F.lit(-1), line["count"], line.parts)
    part = lambda i: F.get(line.parts, F.lit(i))
    open_ones = [F.xxhash64(F.lit(i), line["count"], *(part(j) for j in range(QUARTERS + 1) if j != i)) for i in range(1, QUARTERS + 1)]
    return F.when(line["count"] >= MIN_GENERALISED_TOKENS, F.array(own, *open_ones)).otherwise(F.array(own))


def _ends(tokens: Column) -> Column:
    """Hashes of a longer line's first and last tokens, one of which an edited copy of the line mostly keeps."""
    first, last = (F.xxhash64(F.lit(i), F.slice(tokens, start, END_TOKENS)) for i, start in ((-2, 1), (-3, -END_TOKENS)))
    return F.when(F.size(tokens) > END_TOKENS, F.array(first, last)).otherwise(F.array().cast("array<bigint>"))


def template_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, lines)``: ``line_no``, ``templates`` and ``ends`` of each line that is not blank."""
    general = F.regexp_replace("text", r"\d+", "#")
    # Each step is a transform of its own, so that what the next one uses often is computed once.
    tokens = F.transform(F.split(general, "\n"), lambda line: F.split(F.trim(line), " "))
    parsed = F.transform(F.transform(tokens, _digests), lambda line, i: F.struct(i.alias("line_no"), F.when(line.filled, _templates(line)).alias("templates"), line.ends.alias("ends")))
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.filter(parsed, lambda line: line.templates.isNotNull()).alias("lines"))


def shared_lines(documents: DataFrame, min_documents: int) -> DataFrame:
    """``(doc_id, text_hash, line_no, template, company)`` for each template that ``min_documents`` documents hold.

    ``company`` stands for the nearest lines before and after that fewer documents hold.
    A line whose first or last tokens are shared counts as held too, as an edited copy.
    ``company`` is null in a copy: a document with less than ``OWN_SHARE`` of other lines.
    """
    texts = template_lines(documents)
    held = F.explode(F.array_distinct(F.concat(F.flatten("lines.templates"), F.flatten("lines.ends")))).alias("shared")
    shared = texts.select(held).groupBy("shared").count().where(F.col("count") >= min_documents).select("shared").checkpoint()
    if shared.count() <= MAX_BROADCAST_TEMPLATES:
        shared = F.broadcast(shared)
    wording = lambda i: F.get(F.get(F.col("lines.templates"), i), F.lit(0))
    placed = F.transform("lines", lambda line, i: F.struct(i.alias("place"), line.line_no.alias("line_no"), wording(i - 1).alias("before"), wording(i + 1).alias("after"), F.concat(line.templates, line.ends).alias("templates"), F.size(line.templates).alias("count")))
    document = ["doc_id", "text_hash"]
    return (
        texts.select(*document, F.size("lines").alias("size"), F.explode(placed).alias("line"))
        .select(*document, "size", "line.place", "line.line_no", "line.before", "line.after", "line.count", F.posexplode("line.templates").alias("number", "template"))
        .join(shared, F.col("template") == F.col("shared"), "left_semi")
        # Shared lines that follow each other are one block, with the same surroundings.
        .withColumn("rank", F.dense_rank().over(Window.partitionBy(*document).orderBy("place")))
        .withColumn("block", F.col("place") - F.col("rank"))
        .withColumn("own", F.col("size") - F.max("rank").over(Window.partitionBy(*document)))
        .withColumns({c: f(c, "place").over(Window.partitionBy(*document, "block")) for c, f in (("before", F.min_by), ("after", F.max_by))})
        .where(F.col("number") < F.col("count"))
        .select(*document, "line_no", "template", F.when(F.col("own") >= OWN_SHARE * F.col("size"), F.xxhash64("before", "after")).alias("company"))
    )


def recurring_templates(lines: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """``(recurring, in_copies)``: templates met in at least ``min_documents`` different companies.

    A document counts once, however often it repeats a line. ``in_copies`` tells whether the
    lines go from copies too: not if the companies are fewer than ``min_share`` of the copies,
    which then hold the line as part of their own text.
    """
    return (
        lines.groupBy("doc_id", "text_hash", "template").agg(F.min("company").alias("company"))
        .groupBy("template", "company").count()
        .groupBy("template").agg(F.count("*").alias("companies"), F.sum(F.when(F.col("company").isNull(), F.col("count")).otherwise(0)).alias("copies"))
        .where(F.col("companies") >= min_documents)
        .select(F.col("template").alias("recurring"), (F.col("companies") >= min_share * F.col("copies")).alias("in_copies"))
    )


def drop_recurring_lines(documents: DataFrame, min_documents: int = 5, min_share: float = 0.1) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``; all other columns stay as they are.

    See :func:`recurring_templates` for the two limits. Blank lines never recur. A text
    that is null stays null; one that loses every line becomes empty. Rows with the
    same ``doc_id`` are each treated for their own text.
    """
    lines = shared_lines(documents, min_documents).checkpoint()
    recurring = recurring_templates(lines, min_documents, min_share).checkpoint()
    if recurring.count() <= MAX_BROADCAST_TEMPLATES:
        recurring = F.broadcast(recurring)
    dropped = (
        lines.join(recurring, F.col("template") == F.col("recurring"))
        .where(F.col("company").isNotNull() | F.col("in_copies"))
        .groupBy(F.col("doc_id").alias("dropped doc_id"), F.col("text_hash").alias("dropped text_hash"))
        .agg(F.array_sort(F.collect_set("line_no")).alias("dropped lines"))
    )
    split, gone = F.split(documents.text, "\n"), dropped["dropped lines"]
    # Lines are kept in runs between the dropped ones, which are in order.
    ends = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(split)))
    starts = F.slice(ends, 1, F.size(ends) - 1)
    runs = F.transform(starts, lambda at, i: F.slice(split, at + 2, F.get(ends, i + 1) - at - 1))
    text = F.when(gone.isNull(), documents.text).otherwise(F.array_join(F.flatten(runs), "\n"))
    same = reduce(Column.__and__, [documents.doc_id.eqNullSafe(dropped["dropped doc_id"]), F.xxhash64(documents.text) == dropped["dropped text_hash"]])
    return documents.join(dropped, same, "left").select(*(text.alias(c) if c == "text" else documents[f"`{c}`"] for c in documents.columns))
