"""Packing tokenised documents into windows by the online sum-of-squares rule.

A document longer than a window fills whole windows first. What is left goes, in
order of arrival, to the fill level that keeps the sum of squared counts of partly
filled windows smallest; one array holds these counts. When a partition ends, the
fullest windows still open stay as they are and take in the ids of the emptiest. What
the last window holds is cut into lengths that are powers of two, which need no padding.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WINDOW = 2048
ID_BYTES = 4
MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 64
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("ß"), ord("÷")), *range(ord("ø"), ord("ÿ") + 1)]))
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([.,;:!?%#$&]*)")


class WordIds(dict):
    """Little-endian 32-bit ids of words between spaces, for tokenizers that never join such words.

    Most words are letters and perhaps marks after them. Where the tokenizer lower-cases
    letters and parts them from marks, such a word goes straight to its merge model.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.direct = all(self._merged(w.lower()) + self._whole(".,") == self._whole(w + ".,") for w in ("Words", "GRÖSSE", "élève"))

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, letters: str) -> bytes:
        return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self.model.tokenize(letters.translate(self.letters))])

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word.lower()) if self.direct else None
        if plain is None:
            found = self._whole(word)
        elif plain[2]:
            found = self[plain[1]] + self[plain[2]]
        elif plain[1] != word:
            found = self[plain[1]]
        else:
            found = self._merged(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_LENGTH:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One cache per Python worker, shared by its tasks."""
    return WordIds(tokenizer)


@dataclass
class Piece:
    """A stretch of one document's ids; ``start`` counts the document's ids before it."""

    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, at: int) -> tuple["Piece", "Piece"]:
        head, tail = self.ids[: at * ID_BYTES], self.ids[at * ID_BYTES :]
        return Piece(self.doc_id, self.start, head, self.doc_tokens), Piece(self.doc_id, self.start + at, tail, self.doc_tokens)


def take(pieces: list[Piece], room: int) -> list[Piece]:
    """Remove up to ``room`` ids from the end of ``pieces``, cutting the piece that does not fit."""
    taken = []
    while room and pieces:
        piece = pieces.pop()
        if len(piece) > room:
            piece, tail = piece.cut(room)
            pieces.append(tail)
        taken.append(piece)
        room -= len(piece)
    return taken


@dataclass
class Packer:
    """Windows being filled. ``counts[n]`` is the number of open windows that hold ``n`` ids."""

    window: int = WINDOW
    counts: np.ndarray = field(init=False)
    open: dict[int, list[list[Piece]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.counts = np.zeros(self.window + 1, np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one document and give back the windows that are now full."""
        while len(piece) >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        size = len(piece)
        if not size:
            return
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (counts[h + size] - counts[h] + 1); a full window leaves the sum.
        last = self.window - size
        change = 2 * (self.counts[size:] - self.counts[: last + 1] + 1)
        change[last] = 1 - 2 * self.counts[last]
        change[1:][self.counts[1 : last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.counts[size] + 1
        level = int(change.argmin())
        pieces = [piece]
        if level:
            pieces = self.open[level].pop() + pieces
            self.counts[level] -= 1
        if level + size == self.window:
            yield pieces
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.counts[level + size] += 1

    def rest(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with what the emptiest hold; cut the last ids into lengths that need no padding."""
        windows = deque(window for level in sorted(self.open) for window in self.open[level])
        moved: list[Piece] = []  # the last one goes first
        while windows:
            filled = windows.pop()
            room = self.window - sum(map(len, filled))
            while room and (moved or windows):
                moved = moved or windows.popleft()[::-1]
                filled += take(moved, room)
                room = self.window - sum(map(len, filled))
            if room:
                moved = filled[::-1]
            else:
                yield filled
        while moved:
            yield take(moved, 1 << (sum(map(len, moved)).bit_length() - 1))


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """Sequences of at most ``window`` ids, one row per piece of a document.

    Each document is its ids and then ``end_id``; a null text is an empty one. Every
    id lies in exactly one piece. ``sequence_id`` names the sequence and ``offset`` the
    piece's place in it; ``ids`` (unless left out) are the ids themselves and
    ``ids_crc32`` their checksum. ``tokenizer_file`` is read on the driver; its
    tokenizer must treat words between spaces one by one. Repeated rows are packed
    each for itself.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, packer = word_ids(tokenizer), Packer(window)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[tuple]:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    row = (p.doc_id, p.start, len(p), crc32(p.ids), p.doc_tokens, number, offset)
                    yield (*row, np.frombuffer(p.ids, "<u4").astype(np.int32)) if with_ids else row
                    offset += len(p)
                number += 1

        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                done = []
                for doc_id, ids in zip(part["doc_id"], map(words.encode, part["text"]), strict=True):
                    done += rows(packer.add(Piece(doc_id, 0, ids + end, len(ids) // ID_BYTES + 1)))
                yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame(list(rows(packer.rest())), columns=names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pack, schema + ", ids array<int>" * with_ids)
