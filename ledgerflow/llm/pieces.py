"""Encoding and decoding with a sentencepiece BPE model by a merge-type prefix table.

For every prefix of a text, merging ends in one and the same last piece. An automaton
over the vocabulary lists the pieces that end at a place; the right one is the piece
that can stand after the last piece of the prefix before it, which a test on that
pair alone decides. One pass fills the table, and the pieces are then read from the
end backwards. No merge queue is needed, and the time is linear in the text.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space
NEVER = float("inf")
ALONE = -1  # a character outside the vocabulary, which merges with nothing
MAX_CACHED_PARTS = 250_000
MAX_CACHED_PAIRS = 1_000_000


class PieceTable(dict):
    """Encoder and decoder of one model; as a dict it keeps the ids of frequent parts of texts."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.end_id = library.eos_id()
        byte_ids = [i for i in ids if library.is_byte(i)]
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.piece_ids = {library.id_to_piece(i): i for i in plain}
        order = sorted(plain, key=lambda i: -library.get_score(i))
        #: Merges happen in this order; pieces of one character are there from the start.
        self.rank = {library.id_to_piece(i): n for n, i in enumerate(order) if len(library.id_to_piece(i)) > 1}
        self.byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i for i in byte_ids}
        self.unknown_id = library.unk_id()
        self.bytes_of = [b""] * len(ids)
        for piece, i in self.piece_ids.items():
            self.bytes_of[i] = piece.replace(MARK, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.bytes_of[self.unknown_id] = " ⁇ ".encode()
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.pairs: dict[int, bool] = {}
        self.pieces = {i: piece for piece, i in self.piece_ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.piece_ids.items():
            if len(piece) == 1 or self.split(piece):  # a piece that merging never makes has no place
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # No piece joins anything to a mark after it, nor, in most models, to a line end;
        # texts can be encoded part by part between such places.
        joined = any(MARK in p.lstrip(MARK) for p in self.piece_ids)
        lines = any("\n" in p and len(p) > 1 for p in self.piece_ids)
        self.parts = re.compile(r"(?s).+" if joined else f"{MARK}+[^{MARK}]*|[^{MARK}]+" if lines else f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n+")

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never makes it."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], NEVER))
                if parts[best] + parts[best + 1] not in self.rank:
                    break
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def edge(self, piece: str, side: int) -> list[str]:
        """The pieces that one end of ``piece`` belonged to while it was merged, from its character up."""
        found = [piece]
        while len(found[-1]) > 1:
            found.append(self.split(found[-1])[side])
        return found[::-1]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two neighbouring pieces alone.

        Follows both ends at the border as they grow, in merge order. The pair is
        broken if at some moment the two ends would rather merge with each other.
        """
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            grow_left = self.rank[lefts[i + 1]] if i + 1 < len(lefts) else NEVER
            grow_right = self.rank[rights[j + 1]] if j + 1 < len(rights) else NEVER
            across = self.rank.get(lefts[i] + rights[j], NEVER)
            # Of equal merges the leftmost comes first.
            if across < grow_left and across <= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def __missing__(self, part: str) -> tuple[int, ...]:
        """Ids of a part of a text, from its prefix table."""
        size, pairs = len(self.bytes_of), self.pairs
        # The last piece of the prefix that ends at each character; the entry behind them
        # stands for the empty prefix, which index -1 reaches.
        last = [ALONE] * len(part) + [0]
        done = -1
        for end, (length, piece) in self.automaton.iter(part):
            if end == done:
                continue  # the one piece that fits here is known
            before = last[end - length]
            key = before * size + piece
            if key not in pairs:
                fits = before <= 0 or self.compatible(self.pieces[before], self.pieces[piece])
                if len(pairs) >= MAX_CACHED_PAIRS:
                    pairs.clear()
                pairs[key] = fits
            if pairs[key]:
                last[end], done = piece, end
        ids: list[int] = []
        end = len(part) - 1
        while end >= 0:
            piece = last[end]
            if piece != ALONE:
                ids.append(piece)
                end -= len(self.pieces[piece])
                continue
            if self.byte_ids:
                ids.extend(self.byte_ids[b] for b in reversed(part[end].encode("utf-8", "replace")))
            else:
                ids.append(self.unknown_id)
            end -= 1
        found = tuple(reversed(ids))
        if len(self) < MAX_CACHED_PARTS and len(part) <= 64:
            self[part] = found
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without an end id."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.__getitem__, self.parts.findall(MARK + text.replace(" ", MARK)))))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; the space that encoding puts first is taken off again."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    """One table per Python worker, shared by its tasks."""
    return PieceTable(model)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` per row: the ids of the whole text with the end id, and their text.

    A null text is an empty one. ``model_file`` is read on the driver.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = piece_table(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start : start + 500]
                ids = [[*table.encode(text), table.end_id] for text in rows["text"]]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": [table.decode(i) for i in ids]})

    return _texts(documents).mapInPandas(encode, f"doc_id {_id_type(documents)}, ids array<int>, decoded string")


def encoding_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of what :func:`encode_documents` returns.

    They are taken where the text is encoded, so that no ids travel.
    """
    from hashlib import sha256

    model = Path(model_file).read_bytes()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = piece_table(model)
        decimal = [str(i) for i in range(len(table.bytes_of))]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = [*table.encode(text), table.end_id]
                written = " ".join(map(decimal.__getitem__, ids)).encode()
                rows.append((doc_id, len(ids), sha256(written).hexdigest(), sha256(table.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(documents).mapInPandas(digest, f"doc_id {_id_type(documents)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _id_type(documents: DataFrame) -> str:
    return documents.schema["doc_id"].dataType.simpleString()
