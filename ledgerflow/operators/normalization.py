"""Lookup tables from raw merchant and category texts to their cleaned forms.

The expensive text functions run once per distinct text, after a grouped count has
collapsed the rows, instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import settings
from ledgerflow.functions.text import clean_name, space_title_case, strip_whitespace, title_case


def merchant_name_normalization(raw: DataFrame) -> DataFrame:
    """Each distinct non-null merchant text, its cleaned name and how many rows hold it."""
    counts = (
        raw.where(F.col("merchant").isNotNull())
        .groupBy(F.col("merchant").alias("raw_merchant"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return counts.select(
        "raw_merchant", clean_name(F.col("raw_merchant")).alias("clean_merchant"), "row_count"
    )


def category_normalization(raw: DataFrame) -> DataFrame:
    """Each distinct category text (null as one value), its cleaned form and row count."""
    counts = raw.groupBy(F.col("category").alias("raw_category")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    clean = F.coalesce(clean_name(F.col("raw_category")), F.lit(settings.UNCATEGORIZED))
    return counts.select("raw_category", clean.alias("clean_category"), "row_count")


def title_case_divergence(raw: DataFrame) -> DataFrame:
    """Merchant names whose letter-run title case differs from capitalising after spaces.

    Rows are counted per distinct raw text first, both rules are applied to the
    distinct texts, and the counts are summed per differing pair of forms.
    """
    counts = (
        raw.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stripped = strip_whitespace(F.col("merchant"))
    forms = counts.select(
        title_case(stripped).alias("letter_rule"),
        space_title_case(stripped).alias("space_rule"),
        "n",
    )
    return (
        forms.where(F.col("letter_rule") != F.col("space_rule"))
        .groupBy("letter_rule", "space_rule")
        .agg(F.sum("n").cast("bigint").alias("row_count"))
    )
