"""The placement rule of packing, on pieces made of zeros."""

import random

import pytest

from ledgerflow.llm.packing import ID_BYTES, Packer, Piece


def piece(number, size):
    return Piece(number, 0, bytes(size * ID_BYTES), size)


def squares(levels):
    return sum(levels.count(level) ** 2 for level in set(levels))


def open_levels(packer):
    return [level for level, windows in packer.open.items() for _ in windows]


def test_every_document_goes_where_the_sum_of_squares_is_least():
    draw, packer = random.Random(1), Packer(32)
    for number in range(2000):
        before, size = open_levels(packer), draw.choice([1, 3, 7, 12, 20, 31, 32, 50])
        full = list(packer.add(piece(number, size)))
        assert all(sum(map(len, window)) == 32 for window in full)
        size %= 32
        choices = [[*before, size]] if size else [before]
        for level in {level for level in before if size and level + size <= 32}:
            others = before.copy()
            others.remove(level)
            choices.append([*others, level + size] if level + size < 32 else others)
        after = open_levels(packer)
        assert sorted(after) in map(sorted, choices)
        assert squares(after) == min(map(squares, choices))
        assert all(packer.counts[level] == after.count(level) for level in range(32))


@pytest.mark.parametrize("sizes", [[], [5], [31], [20, 20, 20], [30, 29, 28, 3, 2, 1], [17] * 50, [1] * 31])
def test_open_windows_are_filled_from_the_emptiest(sizes):
    packer = Packer(32)
    for number, size in enumerate(sizes):
        packer.open.setdefault(size, []).append([piece(number, size)])
    sequences = list(packer.rest())
    lengths = [sum(map(len, s)) for s in sequences]
    assert sum(lengths) == sum(sizes)
    assert lengths[: sum(sizes) // 32] == [32] * (sum(sizes) // 32)
    assert all(n & (n - 1) == 0 for n in lengths)
    # The fullest windows keep their document whole and at the front.
    whole = [s[0] for s in sequences if sum(map(len, s)) == 32]
    assert [len(p) for p in whole] == sorted(sizes, reverse=True)[: len(whole)]
    for number, size in enumerate(sizes):
        own = sorted((p.start, len(p)) for s in sequences for p in s if p.doc_id == number)
        assert [start for start, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == size
