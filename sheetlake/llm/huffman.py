"""Canonical, length-limited Huffman codes for token ids, coded and decoded with arrays.

A text's ids start at a multiple of 32 bits and form blocks of ``BLOCK_IDS``. The bit
offset of each block is kept, so blocks decode independently of each other: all blocks of
a segment advance together, one id a step, each by a look-up of its next bits in a table.
"""

from __future__ import annotations

import numpy as np

BLOCK_IDS = 256
# Longest code. Ids fit if there are at most 2 ** MAX_BITS of them.
MAX_BITS = 18


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code for ids with these counts; 0 for ids that never occur.

    Package-merge: ``limit`` times, the lightest items are joined in pairs and merged with
    the single ids; an id's length is the number of those lists that its share is taken from.
    """
    used = np.flatnonzero(counts)
    n, lengths = len(used), np.zeros(len(counts), np.uint8)
    if n > 1 << limit:
        raise ValueError(f"{n} ids do not fit into codes of {limit} bits")
    if n <= 1:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    single = level = counts[used].astype(np.int64)
    alone = [np.ones(n, bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        items = np.concatenate([single, level[0:even:2] + level[1:even:2]])
        order = np.argsort(items, kind="stable")
        level = items[order]
        alone.append(order < n)
    taken = 2 * n - 2
    for is_single in reversed(alone):
        ids = int(is_single[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def _in_code_order(lengths: np.ndarray) -> np.ndarray:
    used = np.flatnonzero(lengths)
    return used[np.argsort(lengths[used], kind="stable")]


def codes(lengths: np.ndarray) -> np.ndarray:
    """The canonical code of each id: rising with length, then with the id."""
    order, out = _in_code_order(lengths), np.zeros(len(lengths), np.uint64)
    room = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    out[order] = (np.cumsum(room) - room) >> (MAX_BITS - lengths[order].astype(np.int64))
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For any next ``MAX_BITS`` bits, the id whose code they start with and its length."""
    order = _in_code_order(lengths)
    ids = np.zeros(1 << MAX_BITS, np.uint32)
    found = np.repeat(order, np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64)))
    ids[:len(found)] = found
    return ids, lengths[ids].astype(np.int64) if len(lengths) else np.zeros(1 << MAX_BITS, np.int64)


def encode(ids: np.ndarray, bounds: np.ndarray, lengths: np.ndarray,
           code: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code texts whose ids start at ``bounds`` (n + 1 values).

    Returns the big-endian 32-bit words of all texts, each text's first word (n + 1 values)
    and the bit offset, within its text, of each block of ``BLOCK_IDS`` ids.
    """
    size = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    words = np.concatenate([[0], np.cumsum((ends[bounds[1:]] - ends[bounds[:-1]] + 31) // 32)])
    n = np.diff(bounds)
    within = ends[:-1] - np.repeat(ends[bounds[:-1]], n)
    at = within + np.repeat(words[:-1] * 32, n)
    word = at >> 5
    value = code[ids] << (64 - (at & 31) - size).astype(np.uint64)
    out = np.zeros(words[-1] + 1, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        total = np.add.reduceat(value, first)  # codes share no bit, so the sum joins them
        out[word[first]] += total >> np.uint64(32)
        out[word[first] + 1] += total & np.uint64(0xFFFFFFFF)
    marks = within[(np.arange(len(ids)) - np.repeat(bounds[:-1], n)) % BLOCK_IDS == 0]
    return out[:-1].astype(">u4"), words, marks.astype(np.uint32)


def decode(words: np.ndarray, starts: np.ndarray, n_ids: np.ndarray, marks: np.ndarray,
           table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of texts that start at words ``starts`` and have ``n_ids`` ids each."""
    n_blocks = (n_ids + BLOCK_IDS - 1) // BLOCK_IDS
    first_block = np.cumsum(n_blocks) - n_blocks
    within = np.arange(n_blocks.sum()) - np.repeat(first_block, n_blocks)
    at = marks.astype(np.int64) + np.repeat(starts.astype(np.int64) * 32, n_blocks)
    left = np.minimum(np.repeat(n_ids, n_blocks) - within * BLOCK_IDS, BLOCK_IDS)
    to = np.repeat(np.cumsum(n_ids) - n_ids, n_blocks) + within * BLOCK_IDS
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], left[order]
    wide = np.concatenate([words, np.zeros(2, words.dtype)]).astype(np.uint64)
    wide = wide[:-1] << np.uint64(32) | wide[1:]
    out, (ids, length) = np.zeros(int(n_ids.sum()), np.uint32), table
    for step in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left, -step))  # blocks that have more than ``step`` ids
        now = at[:active]
        key = wide[now >> 5] >> (64 - MAX_BITS - (now & 31)).astype(np.uint64)
        key = (key & np.uint64((1 << MAX_BITS) - 1)).astype(np.int64)
        out[to[:active] + step] = ids[key]
        at[:active] += length[key]
    return out
