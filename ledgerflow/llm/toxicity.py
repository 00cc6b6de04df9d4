"""Toxic passages as maximum-scoring segments of token log-odds.

Each token gets the log-odds of occurring in toxic against other documents, smoothed
by a Dirichlet prior that follows the token's overall frequency. Beginnings of words
are scored too, so that an inflected insult never seen before is known by its stem.
One linear scan
finds every maximal segment of a text whose tokens add up to more than those around
them. The chance that a clean text of the same length holds such a segment follows
an extreme-value law; that chance, over all segments of a text, calibrates the
document's score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.samples import labelled_texts

TOKEN = re.compile(r"\w+")
STEMS = (4, 5, 6, 7, 8)  # characters of the word beginnings that are scored
MAX_CACHED_WORDS = 200_000
MAX_COUNTED = 300_000


def units(word: str) -> list[str]:
    """A word, and its beginnings that are shorter than the word, marked with a plus."""
    return [word, *(word[:k] + "+" for k in STEMS if k < len(word))]


@dataclass
class ToxicTerms:
    """Significant units as ``(deviations, score)``, the score of any other token, and the calibration.

    ``decay`` and ``constant`` are those of the extreme-value law of clean texts;
    ``slope`` and ``intercept`` turn a text's evidence into a probability.
    """

    scores: dict[str, tuple[float, float]]
    other: float
    decay: float
    constant: float = 0.1
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, word: str) -> float | None:
        """Score of a word's clearest unit; None where no unit is significant."""
        best = max((self.scores[u] for u in units(word) if u in self.scores), default=None)
        return best and best[1]


class WordScores(dict):
    """Scores of words seen so far, so that frequent words are looked up once."""

    def __init__(self, terms: ToxicTerms):
        self.terms = terms
        self.heads = {unit[: STEMS[0]].rstrip("+") for unit in terms.scores}

    def __missing__(self, word: str) -> float | None:
        score = self.terms.score(word) if word[: STEMS[0]] in self.heads else None
        if len(self) < MAX_CACHED_WORDS:
            self[word] = score
        return score


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment as ``(first token, last token, score)``.

    ``places`` and ``scores`` name the tokens with a score of their own; all tokens
    between them score ``other``, which is below zero. Runs in linear time: a stack
    holds the segments that may still join with later ones, with the running totals before
    and after each, so that each segment is passed once.
    """
    found: list[tuple[int, int, float, float]] = []
    passed: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores, strict=True):
        total += other * (place - last - 1)
        before, total, last = total, total + score, place
        if score <= 0:
            continue
        start, low = place, before
        while True:
            # Segments that begin no lower can never join with anything later.
            while found and found[-1][2] >= low:
                passed.append(found.pop())
            if not found or found[-1][3] >= total:
                found.append((start, place, low, total))
                break
            start, _, low, _ = found.pop()
            while passed and passed[-1][0] > start:  # inside the joined segment
                passed.pop()
    return [(start, end, high - low) for start, end, low, high in sorted(found + passed)]


def passages(words: WordScores, text: str) -> tuple[list[tuple[int, int, float]], int]:
    """The maximal segments of a whole text, and its number of tokens."""
    tokens = TOKEN.findall(text.lower())
    hits = [(i, s) for i, s in enumerate(map(words.__getitem__, tokens)) if s is not None]
    if not any(s > 0 for _, s in hits):
        return [], len(tokens)
    return maximal_segments([i for i, _ in hits], [s for _, s in hits], words.terms.other), len(tokens)


def significant(terms: ToxicTerms, text: str, max_expected: float = 0.05) -> list[tuple[int, int, float]]:
    """The segments of which a clean text this long holds at most ``max_expected`` by chance."""
    segments, n = passages(WordScores(terms), text)
    return [s for s in segments if terms.constant * n * math.exp(-terms.decay * s[2]) <= max_expected]


def evidence(words: WordScores, text: str) -> float:
    """How unlikely the text's segments are in a clean text: minus the log of the chance, added up.

    Zero for a text without any positive segment.
    """
    segments, n = passages(words, text)
    terms, total = words.terms, 0.0
    for _, _, score in segments:
        expected = terms.constant * n * math.exp(-terms.decay * score)
        total -= math.log(-math.expm1(-expected)) if expected > 1e-12 else math.log(expected + 1e-300)
    return total


def without_copies(labelled: DataFrame) -> DataFrame:
    """One text of each group of labelled copies, told by the least hash of a text's lines.

    Words of a text that was copied often would else look typical of its label.
    """
    sketch = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))
    return labelled.groupBy("label", sketch.alias("sketch")).agg(F.min_by("text", "doc_id").alias("text"))


def token_counts(labelled: DataFrame) -> DataFrame:
    """``(token, toxic, other)``: documents of either label that hold each word or word beginning."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        frame = lambda: pd.DataFrame([(t, n * y, n * (1 - y)) for (t, y), n in seen.items()], columns=["token", "toxic", "other"])
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen.update({(unit, label) for word in set(TOKEN.findall(text.lower())) for unit in units(word)})
                if len(seen) > MAX_COUNTED:
                    yield frame()
                    seen.clear()
        yield frame()

    return (
        labelled.select("text", "label")
        .mapInPandas(count, "token string, toxic long, other long")
        .groupBy("token")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )


def calibrate(terms: ToxicTerms, values: np.ndarray, labels: np.ndarray) -> None:
    """Fit the two logistic constants to evidence and label by Newton's method."""
    x = np.stack([np.minimum(values, 50.0), np.ones(len(values))], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        w += np.linalg.solve(curve, x.T @ (labels - p) - 0.05 * w)
    terms.slope, terms.intercept = float(max(w[0], 0.0)), float(w[1])


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 10_000, max_terms: int = 20_000,
    prior_share: float = 0.05, min_deviations: float = 3.5, gap_penalty: float = 0.1,
) -> ToxicTerms | None:
    """Learn token scores from at most ``max_documents`` documents with a 0/1 ``toxic`` label.

    ``prior_share`` is the weight of the Dirichlet prior as a share of all counts. A token keeps its own score
    if its log-odds lie ``min_deviations`` standard deviations from zero, the
    ``max_terms`` clearest at most; all others share one score, lowered by
    ``gap_penalty`` so that segments end where toxic words do. Returns None unless both labels occur.
    """
    labelled = without_copies(labelled_texts(documents, labels, "toxic", max_documents)).checkpoint()
    counts = token_counts(labelled).checkpoint()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    if not total.toxic or not total.other:
        return None
    weight = prior_share * (total.toxic + total.other)
    prior = prior_share * (F.col("toxic") + F.col("other"))
    one, two = F.col("toxic") + prior, F.col("other") + prior
    score = F.log(one / (total.toxic + weight - one)) - F.log(two / (total.other + weight - two))
    rows = (
        counts.withColumn("score", score)
        .withColumn("deviations", F.abs("score") / F.sqrt(1 / one + 1 / two))
        .where(F.col("deviations") >= min_deviations)
        .orderBy(F.desc("deviations"), "token")
        .limit(max_terms)
        .collect()
    )
    # Pool what is left; a clean text draws a token of each kind this often.
    rest_toxic = total.toxic - sum(r.toxic for r in rows)
    rest_other = total.other - sum(r.other for r in rows)
    other = math.log((rest_toxic + 1) / (total.toxic + 1)) - math.log((rest_other + 1) / (total.other + 1))
    other = min(other, 0.0) - gap_penalty
    chances = np.array([(r.other + 0.5) / (total.other + 0.5 * len(rows)) for r in rows] + [(rest_other + 1) / (total.other + 1)])
    values = np.array([r.score for r in rows] + [other])
    terms = ToxicTerms({r.token: (r.deviations, r.score) for r in rows}, other, _decay(values, chances / chances.sum()))
    scored = labelled.select("label", evidence_of(F.col("text"), terms).alias("value")).toPandas()
    calibrate(terms, scored["value"].to_numpy(float), scored["label"].to_numpy(float))
    return terms


def _decay(values: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of ``E[exp(decay * score)] = 1`` over the tokens of clean texts."""
    if values.max() <= 0 or values @ chances >= 0:
        return 1.0
    low, high = 0.0, 1.0
    excess = lambda decay: float(chances @ np.exp(np.minimum(decay * values, 500))) - 1
    while excess(high) < 0:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def evidence_of(text: Column, terms: ToxicTerms) -> Column:
    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordScores(terms)
        for batch in batches:
            yield pd.Series([evidence(words, t) if isinstance(t, str) else 0.0 for t in batch], dtype="float64")

    return measure.asNondeterministic()(text)


def score_toxicity(documents: DataFrame, terms: ToxicTerms | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``: how likely its text is toxic, from 0 to 1.

    Null and empty texts hold no passage and get the score of a text without any;
    without trained terms every score is 0.
    """
    if terms is None:
        return documents.select("doc_id", F.lit(0.0).alias("score"))
    found = documents.select("doc_id", evidence_of(F.col("text"), terms).alias("value"))
    odds = F.least(F.col("value"), F.lit(50.0)) * terms.slope + terms.intercept
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
