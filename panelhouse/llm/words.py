"""Words of Arrow text columns as NumPy arrays, for operators that work on Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Words are found and hashed over the bytes of many texts at once, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once. A longer text is still taken whole.
CHUNK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_random = np.random.default_rng(20240601)
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        grown = np.empty((2, n), np.uint64)
        grown[0], grown[1] = _BASE, _INVERSE
        grown[:, 0] = 1
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of some texts in order: byte positions in ``data``, and each word's text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    rolling: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """64-bit hashes of the words, or of the given byte ranges."""
        starts = self.starts if starts is None else starts
        ends = self.ends if ends is None else ends
        return mix((self.rolling[ends] - self.rolling[starts]) * _powers_up_to(len(self.rolling))[1][starts])

    def first_of_row(self) -> np.ndarray:
        """For each text, the number of words before it; one more entry for the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, null as empty, and where each text starts."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """The words of each text; ``lower`` maps A-Z, and nothing else, to a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER_ASCII[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    rolling = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_up_to(n + 1)[0][:n], out=rolling[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, side="right") - 1, rolling)


def in_chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes at most."""
    for batch in batches:
        yield from cut_rows(batch, pc.binary_length(batch.column(text)), size)


def cut_rows(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose ``sizes``, null as 0, add up to about ``limit`` at most. A
    larger row is taken whole."""
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    share = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def equal_before(keys: np.ndarray) -> np.ndarray:
    """For each key, how many equal ones come before it."""
    order = np.argsort(keys, kind="stable")
    found, at = keys[order], np.arange(len(keys))
    new = np.ones(len(keys), bool)
    new[1:] = found[1:] != found[:-1]
    before = np.empty(len(keys), np.int64)
    before[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return before
