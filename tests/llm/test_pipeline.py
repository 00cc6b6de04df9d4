"""The corpus pipeline and its stages; all documents are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm.language import keep_identified
from ledgerflow.llm.line_templates import drop_recurring_lines
from ledgerflow.llm.quality import keep_good
from ledgerflow.llm.simhash import keep_one_each

STORY = "A long walk by the river took them past the mill and on to the next village before dark. "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, place int, node string"


def documents(spark):
    """Null, empty, repeated and near-equal texts, beside columns named like the stages' own."""
    rows = [(1, STORY * 5), (2, STORY * 5), (2, STORY * 5), (None, STORY * 5), (None, "Quite another text, of which there is one alone. " * 3), (3, None), (4, ""), (5, "x")]
    rows += [(None, "Two rows without a name share this text, word for word. " * 3)] * 2
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 0.5, 1, "n") for i, t in rows], SCHEMA)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    # Null and empty texts are copies of each other.
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in kept.collect()) == [(0, "Quite"), (0, "Two r"), (1, "A lon"), (3, ""), (5, "x")]


@pytest.mark.parametrize("stage", [lambda d: keep_identified(d, None), lambda d: keep_good(d, None), drop_recurring_lines, keep_one_each])
def test_stages_keep_columns_and_take_empty_tables(spark, stage):
    docs = documents(spark)
    assert stage(docs).columns == docs.columns
    assert stage(docs.where("false")).collect() == []


def test_pipeline_packs_what_its_stages_keep(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, root)
    ids = {r[0] for r in packed.select("doc_id").distinct().collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert len(ids) > docs.count() / 3 and ids <= {r[0] for r in docs.select("doc_id").collect()}
    # Each kept document is packed whole, and no place of a sequence twice.
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("packed"), F.max("doc_tokens").alias("all"))
    assert pieces.where("packed != all").count() == 0
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("length != end or length > 2048").count() == 0
