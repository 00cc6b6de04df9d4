"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is labelled good or bad. A line is described by shares of its
characters and words and by the same shares of its two neighbours; the chain makes
neighbouring labels agree as often as they did in the labelled documents. The
quality of a document is the length-weighted mean of its lines' probabilities of
being good, from the forward-backward algorithm.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.samples import labelled_texts, runs

NEWLINE, SPACE = 10, 32
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def _byte_classes() -> np.ndarray:
    """One row per class of byte: capital, digit, sentence mark, other symbol, white space."""
    code = np.arange(256)
    capital = (code >= 65) & (code <= 90)
    digit = (code >= 48) & (code <= 57)
    mark = np.isin(code, list(b".,;:'-"))
    letter = capital | ((code >= 97) & (code <= 122)) | (code >= 128)
    blank = code <= SPACE
    return np.stack([capital, digit, mark, ~(letter | digit | mark | blank), blank])


CLASSES = _byte_classes()
OWN_FEATURES = len(CLASSES) + 5


@dataclass
class LineField:
    """Weights of the line features (good against bad) and the log-potentials between neighbours."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def _word_shares(data: np.ndarray, blank: np.ndarray, line_of: np.ndarray, lines: int) -> np.ndarray:
    """Per line: words, and the shares of words and of word pairs that the line already held.

    Words are told apart by a polynomial hash taken from running sums.
    """
    inside = ~blank
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    counts = np.zeros((lines, 3))
    if not len(start):
        return counts
    with np.errstate(over="ignore"):
        power = np.multiply.accumulate(np.full(len(data) + 1, MULTIPLIER, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
        # Two equal words at different places differ by a power; bring all to the last place.
        word = (sums[end] - sums[start]) * power[len(data) - start]
        line = line_of[start]
        keys = word ^ (line.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        pairs = (word[:-1] * np.uint64(31) + word[1:]) ^ (line[:-1].astype(np.uint64) * np.uint64(0x165667B19E3779F9))
    counts[:, 0] = np.bincount(line, minlength=lines)
    counts[:, 1] = counts[:, 0] - np.bincount(line[np.unique(keys, return_index=True)[1]], minlength=lines)
    same = line[:-1] == line[1:]
    pairs, line = pairs[same], line[:-1][same]
    counts[:, 2] = np.bincount(line, minlength=lines) - np.bincount(line[np.unique(pairs, return_index=True)[1]], minlength=lines)
    return counts


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, line lengths in bytes, and the number of lines of each text."""
    joined = "\n".join(texts).encode("utf-8", "replace")
    data = np.frombuffer(joined + b"\n", np.uint8)
    ends = np.flatnonzero(data == NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends - starts
    per_text = np.array([t.count("\n") + 1 for t in texts])
    line_of = np.repeat(np.arange(len(ends)), lengths + 1)
    shares = [np.add.reduceat(row[data], starts, dtype=np.int64) for row in CLASSES]
    shares[-1] = shares[-1] - 1  # the line end itself
    words = _word_shares(data, CLASSES[-1][data], line_of, len(ends))
    size, n_words = np.maximum(lengths, 1)[:, None], np.maximum(words[:, :1], 1)
    own = np.hstack([
        np.stack(shares, axis=1) / size,
        words[:, 1:] / n_words,
        np.log1p(lengths)[:, None] / 10,
        np.minimum(lengths[:, None] / n_words, 50) / 10,
        (lengths == 0)[:, None],
    ])
    first = np.cumsum(per_text) - per_text
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + per_text - 1] = 0
    return np.hstack([own, before, after]), lengths, per_text


def marginals(scores: np.ndarray, transitions: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of neighbouring label pairs.

    All texts advance together, one line at a time; messages are scaled at each step.
    """
    first = np.cumsum(per_text) - per_text
    order = np.argsort(-per_text, kind="stable")
    first, per_text = first[order], per_text[order]
    steps = int(per_text[0])
    active = np.searchsorted(-per_text, -np.arange(steps), side="left")  # texts with more than t lines
    good = 1 / (1 + np.exp(-np.clip(scores, -50, 50)))
    local = np.stack([1 - good, good], axis=1) + 1e-30
    move = np.exp(transitions)
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[first] = local[first] / local[first].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        at = first[: active[t]] + t
        message = (forward[at - 1] @ move) * local[at]
        forward[at] = message / message.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = first[: active[t]] + t
        seen = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * seen[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        message = seen @ move.T
        backward[at - 1] = message / message.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(texts: list[str], labels: np.ndarray, steps: int = 150, ridge: float = 2e-3) -> LineField:
    """Fit the field by gradient ascent; the lines of a text carry the text's label."""
    features, _, per_text = map(np.concatenate, zip(*((f, n, p) for f, n, p in map(line_features, runs(texts))), strict=True))
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.hstack([(features - mean) / spread, np.ones((len(features), 1))])
    truth = np.repeat(labels, per_text)
    # Each text counts once for its lines, so a few very long texts do not decide.
    weight = np.repeat(1 / per_text, per_text) / len(texts)
    follows = np.zeros((2, 2))
    np.add.at(follows, (labels, labels), per_text - 1)
    field = LineField(mean, spread, np.zeros(x.shape[1]), np.zeros((2, 2)))
    moments = [[np.zeros_like(field.weights), np.zeros_like(field.weights)], [np.zeros((2, 2)), np.zeros((2, 2))]]
    for step in range(1, steps + 1):
        chance, pairs = marginals(x @ field.weights, field.transitions, per_text)
        slopes = [x.T @ ((truth - chance) * weight) - ridge * field.weights, (follows - pairs) / max(len(x), 1) - 0.05 * field.transitions]
        for value, slope, (one, two) in zip((field.weights, field.transitions), slopes, moments, strict=True):
            one += 0.1 * (slope - one)
            two += 0.01 * (slope * slope - two)
            value += 0.1 * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    return field


def learn_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 4000, max_text: int = 250_000, max_characters: int = 50_000_000
) -> LineField | None:
    """Fit the field to at most ``max_documents`` documents with a 0/1 ``quality`` label.

    The fit runs on the driver. So it leaves out texts of over ``max_text`` characters, and
    stops at ``max_characters`` in all, taking texts in the order of a hash of the id.
    Returns None where no document is labelled.
    """
    sample = labelled_texts(documents, labels, "quality", max_documents).where(F.length("text") <= max_text)
    so_far = F.sum(F.length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = sample.withColumn("so far", so_far).where(F.col("so far") <= max_characters).drop("so far").toPandas().sort_values(["doc_id", "text"])
    if rows.empty:
        return None
    return fit(rows["text"].tolist(), rows["label"].to_numpy(np.int64))


def text_qualities(field: LineField, texts: list[str]) -> np.ndarray:
    """Length-weighted mean probability of good lines, for whole texts."""
    features, lengths, per_text = line_features(texts)
    scores = ((features - field.mean) / field.spread) @ field.weights[:-1] + field.weights[-1]
    chance, _ = marginals(scores, field.transitions, per_text)
    first = np.cumsum(per_text) - per_text
    weight = lengths + 1
    return np.add.reduceat(chance * weight, first) / np.add.reduceat(weight, first)


def quality_of(text: Column, field: LineField | None) -> Column:
    """Quality of a whole text from 0 to 1; a null text is scored as an empty one.

    An untrained field gives 0.5 everywhere.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if field is None or batch.empty:
                yield pd.Series(0.5, index=batch.index, dtype="float64")
            else:
                yield pd.Series(np.concatenate([text_qualities(field, run) for run in runs(batch)]))

    return score.asNondeterministic()(text)


def score_quality(documents: DataFrame, field: LineField | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``, repeated rows included."""
    return documents.select("doc_id", quality_of(F.col("text"), field).alias("score"))


def keep_good(documents: DataFrame, field: LineField | None, min_score: float = 0.5) -> DataFrame:
    """Rows of ``documents`` of at least ``min_score``; columns stay as they are, whatever their names."""
    found = "found quality"
    return documents.withColumn(found, quality_of(F.col("text"), field)).where(F.col(f"`{found}`") >= min_score).drop(found)
