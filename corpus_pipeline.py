"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept. ``run`` writes every stage's result to
the shared folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language import keep_identified, learn_languages
from ledgerflow.llm.line_templates import drop_recurring_lines
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import keep_good, learn_quality
from ledgerflow.llm.simhash import keep_one_each
from ledgerflow.session import work_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language that the labelled documents have taught."""
    return keep_identified(docs, learn_languages(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lines are mostly good."""
    return keep_good(docs, learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    kept = drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_each(docs, shingle_words=3, max_bits=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", filter_quality),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
