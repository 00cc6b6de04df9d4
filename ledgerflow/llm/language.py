"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of fixed-length windows; each
keeps its strongest response in the window, and a softmax layer turns those into
language probabilities. The network is trained in numpy on windows of labelled
texts. A document's probabilities are those of all its windows, weighted by the
number of bytes in each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.samples import runs

WINDOW = 128
WIDTHS = (2, 3, 4)  # at most two pairs of bytes each
FILTERS = 12
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """``filters[w][k]`` maps the byte at offset ``k`` to its part of each filter's response."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of every filter in each window, and where it was."""
        best, where = [], []
        for table in self.filters:
            width, length = len(table), windows.shape[1]
            z = table[0][windows[:, : length - width + 1]]
            for k in range(1, width):
                z += table[k][windows[:, k : length - width + 1 + k]]
            at = z.argmax(axis=1)
            where.append(at)
            best.append(np.take_along_axis(z, at[:, None, :], axis=1)[:, 0])
        return np.maximum(np.hstack(best) + self.bias, 0), where


class PairScorer:
    """A trained network whose filters read two bytes at a time, for fast scoring.

    Each filter becomes one table per pair of bytes it covers, so a response is the
    sum of one or two look-ups instead of one per byte.
    """

    def __init__(self, net: ByteNetwork):
        self.net = net
        self.tables = []
        for table in net.filters:
            width = len(table)
            for f in range(FILTERS):
                parts = [(k, (table[k, :, f][:, None] + table[k + 1, :, f]).ravel()) for k in range(0, width - 1, 2)]
                if width % 2:  # the last byte alone, read as the second of a pair
                    parts.append((width - 2, np.tile(table[width - 1, :, f], 256)))
                self.tables.append((width, parts))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Softmax over the languages for each window of bytes."""
        pairs = (windows[:, :-1].astype(np.intp) << 8) | windows[:, 1:]
        best = np.empty((len(windows), len(self.tables)), np.float32)
        for f, (width, parts) in enumerate(self.tables):
            last = windows.shape[1] - width + 1
            responses = [np.take(table, pairs, mode="clip")[:, at : at + last] for at, table in parts]
            best[:, f] = (responses[0] if len(parts) == 1 else responses[0] + responses[1]).max(axis=1)
        logits = np.maximum(best + self.net.bias, 0) @ self.net.weights + self.net.offset
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def to_windows(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


def train(windows: np.ndarray, targets: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 7) -> ByteNetwork:
    """Fit the network by gradient descent with per-weight step sizes."""
    rng = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(total, np.float32),
        rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*net.filters, net.bias, net.weights, net.offset]
    squares = [np.full_like(p, 1e-6) for p in parameters]
    column = np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 128):
            rows = order[start : start + 128]
            x = windows[rows]
            hidden, where = net.responses(x)
            logits = hidden @ net.weights + net.offset
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            gradients = []
            for i, table in enumerate(net.filters):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradient = np.zeros_like(table)
                for k in range(len(table)):
                    # Only the bytes under a filter's strongest response move it.
                    seen = np.take_along_axis(x, where[i] + k, axis=1)
                    np.add.at(gradient[k], (seen, column), part)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), hidden.T @ error + 1e-5 * net.weights, error.sum(axis=0)]
            for p, s, g in zip(parameters, squares, gradients, strict=True):
                s += g * g
                p -= 0.1 * g / np.sqrt(s)
    return net


def learn_languages(documents: DataFrame, documents_per_language: int = 600, windows_per_document: int = 4) -> ByteNetwork | None:
    """Train on windows of labelled documents (``text`` and non-null ``lang``).

    At most ``documents_per_language`` documents of each language take part, chosen
    by a hash of the id, with ``windows_per_document`` windows spread evenly over
    each whole text. Returns None where no document is labelled.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = F.xxhash64("doc_id")
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(order, "doc_id"))
    chosen = (
        labelled.select("doc_id", "lang")
        # First within parts of a language, so that a common one is no single task's work.
        .withColumn("part", F.pmod(order, F.lit(64))).withColumn("place", rank("lang", "part")).where(F.col("place") <= documents_per_language)
        .withColumn("place", rank("lang")).where(F.col("place") <= documents_per_language)
        .select(F.col("doc_id").alias("sample_id"), F.col("lang").alias("sample_lang"))
    )
    step = F.greatest(F.length("text") / windows_per_document, F.lit(WINDOW))
    starts = F.sequence(F.lit(0), F.lit(windows_per_document - 1))
    rows = (
        labelled.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), (F.col("doc_id") == F.col("sample_id")) & (F.col("lang") == F.col("sample_lang")))
        .select(
            "lang",
            F.transform(starts, lambda i: F.substring(F.col("text"), (i * step + 1).cast("int"), F.lit(WINDOW))).alias("pieces"),
        )
        .select("lang", F.explode("pieces").alias("piece"))
        .where(F.col("piece").rlike(r"\p{L}"))
        .toPandas()
        .sort_values(["lang", "piece"])
    )
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    data = b"".join(p.encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0") for p in rows["piece"])
    targets = rows["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    return train(to_windows(data), targets, languages)


def document_probabilities(net: PairScorer, texts: list[str]) -> np.ndarray:
    """Language probabilities of whole texts, every window weighted by its bytes."""
    encoded = [t.encode("utf-8", "replace") or b"\0" for t in texts]
    counts = np.array([-(-len(e) // WINDOW) for e in encoded])
    windows = to_windows(b"".join(e.ljust(n * WINDOW, b"\0") for e, n in zip(encoded, counts, strict=True)))
    parts = [net.probabilities(windows[i : i + 256]) for i in range(0, len(windows), 256)]
    weight = np.maximum((windows != 0).sum(axis=1), 1)[:, None]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    total = np.add.reduceat(np.vstack(parts) * weight, first, axis=0)
    return total / np.add.reduceat(weight, first, axis=0)


def language_of(text: Column, net: ByteNetwork | None) -> Column:
    """``struct(lang, score)`` of a whole text; ``und`` with score 0 where it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = PairScorer(net) if net else None
        for batch in batches:
            names, scores = [], []
            for run in runs(batch):
                known = [scorer is not None and LETTER.search(t) is not None for t in run]
                if any(known):
                    chances = document_probabilities(scorer, run)
                    best = chances.argmax(axis=1)
                for i, ok in enumerate(known):
                    names.append(net.languages[best[i]] if ok else UNDETERMINED)
                    scores.append(min(1.0, float(chances[i, best[i]])) if ok else 0.0)
            yield pd.DataFrame({"lang": names, "score": scores})

    return identify.asNondeterministic()(text)


def identify_languages(documents: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``documents``, repeated rows included."""
    return documents.select("doc_id", language_of(F.col("text"), net).alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def keep_identified(documents: DataFrame, net: ByteNetwork | None, min_score: float = 0.3) -> DataFrame:
    """Rows of ``documents`` whose language is recognised with at least ``min_score``.

    Texts that are null or have no letter go. Columns stay as they are, whatever their names.
    """
    found = "found language"
    marked = documents.withColumn(found, language_of(F.col("text"), net))
    return marked.where((F.col(f"`{found}`.lang") != UNDETERMINED) & (F.col(f"`{found}`.score") >= min_score)).drop(found)
