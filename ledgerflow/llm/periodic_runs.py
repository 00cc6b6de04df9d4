"""Stretches of a text that repeat the same words over and over, and texts without them.

A run is a stretch of words with a smallest period ``p`` that holds at least two periods
and that no neighbouring word extends. Every run contains a Lyndon word of length ``p``
that starts at some position and is the longest there, under the order of the words or
its reverse. So two candidates for each position are enough: each is extended to the
right and to the left by the longest common extension of the two positions, which a
suffix tree of the words, and one of the words reversed, give in constant time.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN = "struct<start:long,length:long,period:long>"


class SuffixTree:
    """Longest common prefixes of the suffixes of a sequence of numbers above 0.

    The tree is built from left to right in linear time. A tour around it notes the
    depth of each node it passes; two suffixes share as many words as the lowest depth
    between their leaves.
    """

    def __init__(self, words: list[int]):
        symbols = [*words, 0]
        size, width = len(symbols), max(symbols) + 1
        begin, end, link, leaves = [0], [0], [0], []
        child: dict[int, int] = {}
        node = length = waiting = edge = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            made = 0  # the inner node whose suffix link is still open
            while waiting:
                if not length:
                    edge = at
                key = node * width + symbols[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    if made:
                        link[made], made = node, 0
                else:
                    first = begin[below]
                    if length >= end[below] - first:
                        edge += end[below] - first
                        length -= end[below] - first
                        node = below
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if made:
                            link[made] = node
                        break
                    split = child[key] = len(begin)
                    begin.append(first)
                    end.append(first + length)
                    link.append(0)
                    begin[below] = first + length
                    child[split * width + symbols[first + length]] = below
                    child[split * width + symbol] = len(begin)
                    if made:
                        link[made] = split
                    made = split
                leaves.append(len(begin))
                begin.append(at)
                end.append(size)
                link.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._walk(child, width, np.array(end) - np.array(begin), np.array(leaves))

    def _walk(self, child: dict[int, int], width: int, sizes: np.ndarray, leaves: np.ndarray) -> None:
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        nodes = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        bounds = np.searchsorted(keys[order] // width, np.arange(len(sizes) + 1)).tolist()
        edges, first, depths = sizes.tolist(), [0] * len(sizes), []
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back from a child
                depths.append(depth)
                continue
            depth += edges[node]
            first[node] = len(depths)
            depths.append(depth)
            for below in reversed(nodes[bounds[node] : bounds[node + 1]]):
                stack.append((-1, depth))
                stack.append((below, depth))
        self.depths = np.array(depths, np.int64)
        #: Place of each suffix in the tour, which is also its rank among the suffixes.
        self.places = np.array(first)[leaves]

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Words that the suffixes at ``one`` and ``two`` share, for each pair of different positions.

        The minimum over a range is that of two overlapping ranges of a power of two. The
        minima of one power are made from those below, so only one set is held.
        """
        low, high = np.minimum(self.places[one], self.places[two]), np.maximum(self.places[one], self.places[two])
        powers = np.frexp(high - low + 1)[1] - 1
        found, minima = np.zeros(len(low), np.int64), self.depths
        for power in range(int(powers.max(initial=0)) + 1):
            now = powers == power
            found[now] = np.minimum(minima[low[now]], minima[high[now] + 1 - (1 << power)])
            minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
        return found


def lyndon_ends(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each suffix, where its longest Lyndon prefix ends, under the order of the words and its reverse.

    That is the next suffix with a lower rank, or a higher one; 0 if there is none.
    """
    lower, higher = [0] * len(ranks), [0] * len(ranks)
    for ends, sign in ((lower, 1), (higher, -1)):
        open_: list[int] = []
        for at, rank in enumerate(ranks):
            while open_ and sign * ranks[open_[-1]] > sign * rank:
                ends[open_.pop()] = at
            open_.append(at)
    return lower, higher


def all_runs(words: list[int]) -> np.ndarray:
    """Every run of a sequence of numbers above 0: rows of start, length and period."""
    size = len(words)
    ahead = SuffixTree(words)
    ends = np.concatenate([np.array(e[:size], np.int64) for e in lyndon_ends(ahead.places.tolist())])
    starts = np.tile(np.arange(size), 2)
    starts, ends = starts[ends > 0], ends[ends > 0]
    right = ahead.common(starts, ends)
    del ahead
    left = SuffixTree(words[::-1]).common(size - starts, size - ends)
    periods = ends - starts
    lengths = left + periods + right
    found = np.stack([starts - left, lengths, periods], axis=1)[lengths >= 2 * periods]
    return np.unique(found, axis=0)


def repetitive_parts(words: list[bytes], window: int, passes: int = 4) -> Iterator[tuple[int, int]]:
    """Parts of a text, as ``(start, stop)``, outside which no run of ``2 * window`` words or more can lie.

    Each word of such a run belongs to ``window`` words in a row that the run holds twice.
    So only stretches covered by repeated windows are left, and windows must repeat within
    their stretch. Each further pass only saves work.
    """
    count = len(words) - window + 1
    if count < 2:
        return
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for k in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count]
    at, part = np.arange(count), np.zeros(count, np.int64)
    for _ in range(passes):
        keys = windows[at] ^ (part.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        kept, whole = at[repeated], repeated.all()
        if not len(kept):
            return
        part = np.concatenate([[0], np.cumsum(np.diff(kept) > window)])
        at = kept
        if whole:
            break
    edges = np.flatnonzero(np.diff(part)) + 1
    for one in np.split(at, edges):
        yield int(one[0]), int(one[-1]) + window


def text_runs(words: list[bytes], min_words: int) -> list[tuple[int, int, int]]:
    """The runs of at least ``min_words`` words as ``(start, length, period)``, by start, then period."""
    found = []
    for start, stop in repetitive_parts(words, max(1, (min_words + 1) // 2)):
        if stop - start >= min_words:
            numbers: dict[bytes, int] = {}
            runs = all_runs([numbers.setdefault(w, len(numbers) + 1) for w in words[start:stop]])
            found += [(start + s, n, p) for s, n, p in runs.tolist() if n >= min_words]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run, its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """``(doc_id, runs, text)``: each text's periodic runs, and the text with one period left of each.

    Words are what ASCII white space parts, numbered from 0. ``runs`` holds start, length
    and period of every run of at least ``min_words`` words, by start, then period. In the
    new text one space parts the words. A null or empty text has no runs and gives an empty
    text; repeated rows are treated alike, and other columns are left out. Texts are handled
    one by one, so memory grows with the longest repetitive part of a single text.
    """

    @F.pandas_udf(f"struct<runs:array<{RUN}>,text:string>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch:
                words = text.encode().split() if isinstance(text, str) else []
                found = text_runs(words, min_words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pd.DataFrame({"runs": runs, "text": texts})

    return documents.select("doc_id", read.asNondeterministic()("text").alias("found")).select("doc_id", "found.runs", "found.text")
