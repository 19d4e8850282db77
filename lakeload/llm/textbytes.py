"""Words of many texts at once, found and hashed in their UTF-8 bytes.

Arrow keeps the texts of a batch end to end in one buffer. These helpers work on slices of
that buffer with numpy. A hash of a byte or word range comes from prefix sums of a polynomial
modulo 2**64, so every range costs the same, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Working arrays take some 50 bytes for each byte of a block, in every task.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD1342543DE82EF95 | 1
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base & (2**64 - 1), np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a one-to-one map)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order, by sorting: several times faster here than numpy.unique."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z if `fold_case`."""
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def is_space() -> np.ndarray:
    """True for the bytes of ASCII white space, 0x20 and 0x09-0x0D."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


@dataclass
class Block:
    """Neighbouring texts: row `i` has the bytes offsets[i] to offsets[i + 1] of data."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of about `size` bytes; a longer text is a block of its own.

    Null counts as an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a block in order: row `i` has the words first[i] to first[i + 1]."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


def find_words(block: Block, separator: np.ndarray) -> Words:
    """Runs of bytes that `separator` (a table of 256 flags) does not mark."""
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(separator[block.data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    cuts = block.offsets[1:-1]
    cuts = distinct(cuts[(cuts > 0) & (cuts < n)])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # two texts meet there without a separator
    if len(cuts):
        start, stop = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([stop, cuts]))
    return Words(start, stop, np.searchsorted(start, block.offsets))


def word_hashes(block: Block, words: Words, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(values[block.data] * _power(_BASE, len(block.data)), out=sums[1:])
    inverse = _power(pow(_BASE, -1, 2**64), len(block.data) + 1)
    return mix((sums[words.stop] - sums[words.start]) * inverse[words.start])


class Runs:
    """Hashes of any run of neighbouring words."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _power(_WORD_BASE, len(hashes)), out=self._sums[1:])
        self._inverse = _power(pow(_WORD_BASE, -1, 2**64), len(hashes) + 1)

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])


def spans(first: np.ndarray, width: int, whole_if_shorter: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every run of `width` items within its row, and the rows' first runs.

    A row with fewer items, but not none, gives one run of them all if `whole_if_shorter`.
    """
    n = np.diff(first)
    count = np.maximum(n - width + 1, 0)
    if whole_if_shorter:
        count[(n > 0) & (n < width)] = 1
    begin = np.concatenate([[0], np.cumsum(count)])
    start = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], count)
    return start, np.minimum(start + width, np.repeat(first[1:], count)), begin
