"""A compressed FM-index over a sequence of numbers.

The sequence's Burrows-Wheeler transform is kept in a wavelet matrix of packed bits. Backward
search counts how often a run of symbols occurs; many runs are searched at the same time.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits with the number of ones before each word of 64."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view(np.uint64)
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])
        self.zeros = len(bits) - int(self._before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each place."""
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self._words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self._before[word] + np.bitwise_count(below)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the sorted length."""
    rank, step = symbols.astype(np.int64), 1
    while True:
        after = np.full(len(rank), -1)
        after[: max(len(rank) - step, 0)] = rank[step:]
        key = rank * (len(rank) + int(rank.max()) + 2) + after + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        step *= 2


class FMIndex:
    """Index of `symbols`, numbers from 0 up, that start and end with a 0 that no search asks for."""

    def __init__(self, symbols: np.ndarray) -> None:
        symbols = symbols.astype(np.int64)
        last = symbols[suffix_order(symbols) - 1]  # the first suffix takes the sequence's last symbol
        self._size = len(symbols)
        self._first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self._levels: list[Bits] = []
        self._shift = list(range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1))
        row = last
        for shift in self._shift:
            bit = (row >> shift) & 1
            self._levels.append(Bits(bit))
            row = np.concatenate([row[bit == 0], row[bit == 1]])

    def _rank(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol stands before places `low` and `high` of the transform."""
        start = np.zeros_like(low)
        for shift, level in zip(self._shift, self._levels, strict=True):
            one = ((symbol >> shift) & 1).astype(bool)
            a, b, c = level.ones(start), level.ones(low), level.ones(high)
            start, low, high = (np.where(one, level.zeros + n, x - n) for n, x in ((a, start), (b, low), (c, high)))
        return low - start, high - start

    def matching_lengths(self, symbols: np.ndarray, ends: np.ndarray, most: int, least_count: int = 2) -> np.ndarray:
        """For each end, how many symbols of `symbols` before it occur together `least_count` times in the index, up to `most`."""
        length = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self._size)
        for step in range(1, most + 1):
            symbol = symbols[ends[active] - step]
            a, b = self._rank(symbol, low, high)
            low, high = self._first[symbol] + a, self._first[symbol] + b
            alive = high - low >= least_count
            active, low, high = active[alive], low[alive], high[alive]
            length[active] = step
            if not len(active):
                break
        return length
