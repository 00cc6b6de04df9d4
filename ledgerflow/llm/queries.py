"""Ready-made queries over a folder of stored tables: ``(spark, root) -> DataFrame``.

Each applies one operator to its whole table. Where a model is learned, rows whose id
falls into one class of a stable split are held out, and marked in the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language, line_templates, packing, page_text, pieces, quality, simhash, source_mix, toxicity, vector_duplicates, vector_search
from ledgerflow.llm.samples import id_remainder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; ``predicted`` marks scores from 0.3."""
    documents, held_out = _table(spark, root, "documents"), id_remainder("doc_id", 4) == 2
    terms = toxicity.learn_toxicity(documents, _table(spark, root, "labels").where(~held_out))
    scores = toxicity.score_toxicity(documents, terms)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    documents, held_out = _table(spark, root, "documents"), id_remainder("doc_id", 3) == 1
    found = language.identify_languages(documents, language.learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that recur across documents, and how many characters they held."""
    documents = _table(spark, root, "documents").withColumn("before", F.length("text"))
    return line_templates.drop_recurring_lines(documents).select("doc_id", "text", (F.col("before") - F.length("text")).alias("n_dropped_chars"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json"), with_ids=False)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, with its length in characters."""
    return page_text.extract_pages(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product in 64ths, of every twentieth vector."""
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < 2.0**50, F.floor(64 * x).cast("double")).otherwise(64 * x))
    vectors = _table(spark, root, "embeddings").withColumn("embedding", whole)
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's lines are; ``predicted`` marks scores from 0.5."""
    documents, held_out = _table(spark, root, "documents"), id_remainder("doc_id", 3) == 1
    field = quality.learn_quality(documents, _table(spark, root, "labels").where(~held_out))
    scores = quality.score_quality(documents, field)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's piece ids and of the text they decode to."""
    return pieces.encoding_digests(_table(spark, root, "documents"), _vocabulary("piece_bpe_32k.model"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.93."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, root, "embeddings"), 0.93)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources, weighted 5, 2, 1 in turn, takes of each document."""
    documents = _table(spark, root, "documents").withColumn("sources", F.array("source"))
    mixed = source_mix.mix_sources(documents, weights=(5, 2, 1))
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), (F.col("size") * F.col("uses")[0]).alias("taken"))
