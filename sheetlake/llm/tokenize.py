"""Token ids of whole columns of texts, encoding each distinct word once.

Byte-pair vocabularies that drop white space encode every word by itself, so a text's ids
are those of its words in a row. Words are found and numbered with array arithmetic; only
words not met before go through the tokenizer.
"""

from __future__ import annotations

import os
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from sheetlake.llm.textbuf import Block, text_blocks

# Words remembered per task; beyond that, the memory starts afresh. Most words past the common
# ones do not come again, and each Python worker of an executor holds as many.
REMEMBERED = 100_000
# New words that go through the tokenizer at once.
ENCODED_AT_ONCE = 5_000

# Byte-level vocabularies write these bytes as the characters from 256 on, others as themselves.
_SHIFTED = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_SHIFTED)}


def _kinds() -> np.ndarray:
    table = np.full(256, 2, np.uint8)
    table[[10, 32]] = 0  # these part words in every tokenizer that drops white space
    table[65:91] = table[97:123] = 1
    table[48:58] = table[128:] = 3
    return table


_SPACE, _LETTER, _SIGN = 0, 1, 2
KINDS = _kinds()


def _pieces(block: Block) -> np.ndarray:
    """First bytes of the pieces: after white space, and where a sign follows an ASCII letter."""
    kind = KINDS[block.data]
    first = np.zeros(len(kind), bool)
    first[1:] = (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)
    first[1:] |= (kind[:-1] == _LETTER) & (kind[1:] == _SIGN)
    first[block.offsets[:-1][block.offsets[:-1] < len(kind)]] = True
    return np.flatnonzero(first)


class WordEncoder:
    """Encodes blocks of texts with a tokenizer given as its JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, and each further thread of the tokenizer would keep memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        probe = ["one", "words", "caf\u00e9", "\u00e0\u00df", "\u0436\u5b57"]
        self._direct = all(self._by_model(w) == self._in_full([w])[0] for w in probe)
        self._lowers = self._in_full(["AZ"]) == self._in_full(["az"])
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _in_full(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _by_model(self, word: str) -> list[int]:
        """Ids of a lower-case word of letters, without the steps that find words in a text."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self._model.tokenize(word)]

    def _encode(self, words: list[str]) -> list[list[int]]:
        plain = [self._direct and w.isalpha() and w.islower() and w == w.lower()
                 and (w.isascii() or is_normalized("NFC", w)) for w in words]
        rest = iter(self._in_full([w for w, p in zip(words, plain) if not p]))
        return [self._by_model(w) if p else next(rest) for w, p in zip(words, plain)]

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of words that are not in memory yet."""
        ids, lengths = [self._ids], [np.zeros(0, np.int64)]
        for first in range(0, len(words), ENCODED_AT_ONCE):
            found = self._encode([w.decode("utf-8", "replace") for w in words[first:first + ENCODED_AT_ONCE]])
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for each in found for i in each), np.uint32, int(lengths[-1].sum())))
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ids = np.concatenate(ids)
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(np.concatenate(lengths))])

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word in memory, learning the new ones."""
        if len(self._known) > REMEMBERED:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if new:
            self._learn(new)
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def _pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """First byte and word number of each piece of a block."""
        starts, data = _pieces(block), block.data
        if self._lowers:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        edges = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                       [None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        numbers = self._numbers([w.rstrip(b" \n") for w in coded.dictionary.to_pylist()])
        return starts, numbers[coded.indices.to_numpy()]

    def count(self, block: Block) -> np.ndarray:
        """The number of ids of each text."""
        starts, number = self._pieces(block)
        ends = np.concatenate([[0], np.cumsum(np.diff(self._bounds)[number])])
        return np.diff(ends[np.searchsorted(starts, block.offsets)])

    def __call__(self, block: Block, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and each text's first (n + 1 values); ``end_id`` closes each text."""
        starts, number = self._pieces(block)
        lengths = self._bounds[number + 1] - self._bounds[number]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._bounds[number] - ends[:-1], lengths)]
        bounds = ends[np.searchsorted(starts, block.offsets)]
        if end_id is not None:
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
        return ids, bounds


def encode_texts(encoder: WordEncoder, texts: pa.Array, end_id: int | None = None,
                 dtype: str = "<u4") -> pa.Array:
    """Each text's ids as packed little-endian integers; a null is an empty text."""
    out = []
    for block in text_blocks(texts, 4 << 20):
        ids, bounds = encoder(block, end_id)
        ids = ids.astype(dtype)
        out.append(pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1,
            [None, pa.py_buffer(bounds.astype(np.int64) * ids.itemsize), pa.py_buffer(ids)]))
    return pa.chunked_array(out, pa.large_binary()).combine_chunks().cast(pa.binary())
