"""Words of whole Arrow text columns as numpy arrays.

A batch of texts is one run of UTF-8 bytes plus offsets, so words can be found and hashed for all of
its documents at once, without a Python object per word.  Word definitions here depend only on
ASCII characters; every byte of a longer UTF-8 sequence is 128 or more, so bytes can be tested alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19  # texts handled at once in a task, so that their arrays fit into caches; one longer text is a block of its own
BLOCK_ROWS = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_ALPHANUMERIC = np.zeros(256, bool)
_ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NOT_BLANK = np.ones(256, bool)
_NOT_BLANK[[32, *range(9, 14)]] = False
WORD_BYTES = {"alphanumeric": _ALPHANUMERIC, "not_blank": _NOT_BLANK}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a block: byte spans, the document each belongs to, and a 64-bit hash of each."""

    data: np.ndarray  # bytes of all texts, A-Z in lower case
    offsets: np.ndarray  # where each document begins, and the end of the last
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each document's first word, and the number of words
    hash: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, below ``n``."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of up to ``BLOCK_ROWS`` rows and about ``most`` bytes: first row, row after the last, bytes, offsets."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        stop = min(stop, row + BLOCK_ROWS)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray, kind: str) -> Words:
    """All words of a block's documents, in order.  ``kind`` is a key of ``WORD_BYTES``."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = WORD_BYTES[kind][data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cuts = offsets[1:-1]  # a word never runs on into the next document
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(before & ~inside)
    run_on = np.unique(cuts[inside[cuts] & before[cuts]]) if len(cuts) else cuts
    if len(run_on):
        start, end = np.sort(np.append(start, run_on)), np.sort(np.append(end, run_on))
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), hashes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``size`` consecutive words of one document: index of the first word, and a hash of the window."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += words.hash[i : i + n]
    doc = words.doc
    at = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return at, mix(total[at] + np.uint64(size))
