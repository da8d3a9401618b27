"""Array arithmetic over the UTF-8 bytes of a whole column of texts.

An Arrow string column is one byte buffer with offsets, so words and their hashes can be
found for thousands of texts at once, without a Python step per row or word. Texts are
handled in blocks of bounded size; a text longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so its powers can be inverted modulo 2**64


class Block(NamedTuple):
    """Rows ``first`` to ``last`` of a column: their bytes and ``last - first + 1`` offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: hash, first and end byte, and each text's first word (n + 1 values)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of about ``block_bytes``; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all their bits."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    return values


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        table[first:last + 1] = True
    return table


# ASCII letters and digits, and every byte of a character outside ASCII.
WORD_BYTES = _word_bytes()


class _Powers:
    """Powers of the multiplier and of its inverse, grown as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
                steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_powers = _Powers()


class SpanHasher:
    """Hashes of any byte spans of one block, from running sums of its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of runs of true values; a run never spans two texts."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[firsts[1:] - 1] = inside[firsts[1:] - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(block: Block) -> Words:
    """The words of each text: runs of letters and digits, punctuation and spaces between them."""
    starts, ends = runs(WORD_BYTES[block.data], block.offsets)
    hashes = SpanHasher(block.data)(starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, and each text's first one (n + 1 values).

    A text with fewer words has one shingle of all of them; a text without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], counts)
    limits = np.repeat(bounds[1:], counts)
    out = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        out *= np.uint64(_MULTIPLIER)
        out += np.where(starts + k < limits, padded[starts + k], np.uint64(0))
    return mix(out), firsts


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values along the first axis; 0 where a text has none."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = bounds[:-1] < bounds[1:]
    if filled.any():
        out[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return out
