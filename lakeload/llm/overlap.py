"""T-occurrence search: sets that share at least T items with a given one, by DivideSkip over inverted lists."""

from __future__ import annotations

import math
from bisect import bisect_left
from heapq import merge
from itertools import groupby

import numpy as np

#: How much a probe of a long list costs against reading one entry of a short one.
PROBE = 0.01


class Sets:
    """Inverted lists over sets of items. Set `i` holds items[bounds[i]:bounds[i + 1]] and has sizes[i] items in all.

    Items that no other set holds may be left out of `items`, but count in `sizes`.
    """

    def __init__(self, items: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        _, self._item = np.unique(items, return_inverse=True)
        self._bounds, self._sizes, self._percent = bounds, sizes, percent
        self.waiting = np.ones(len(sizes), bool)
        self._lists = np.repeat(np.arange(len(sizes)), np.diff(bounds))
        order = np.argsort(self._item, kind="stable")
        self._lists, self._listed = self._lists[order], self._item[order]
        self.compact()

    def compact(self) -> None:
        """Drop the sets that no longer wait from all lists."""
        on = self.waiting[self._lists]
        self._lists, self._listed = self._lists[on], self._listed[on]
        self._first = np.concatenate([[0], np.cumsum(np.bincount(self._listed, minlength=len(self._item) + 1))])
        self.left = int(self.waiting.sum())

    def similar(self, one: int) -> list[int]:
        """The waiting sets whose intersection with set `one` has at least `percent` hundredths of the union.

        Short lists are merged by a heap. The longest lists are only probed, for sets that the short ones
        hold often enough to reach the least overlap with all of the long ones.
        """
        percent, size = self._percent, int(self._sizes[one])
        least = -(-percent * size // 100)
        item = self._item[self._bounds[one] : self._bounds[one + 1]]
        begin, end = self._first[item], self._first[item + 1]
        order = np.argsort(end - begin, kind="stable")
        order = order[(end > begin)[order]]
        if len(order) < least:
            return []
        longest = int((end - begin)[order[-1]])
        probed = min(least - 1, int(least / (PROBE * math.log2(longest + 1) + 1)))
        lists = [self._lists[a:b].tolist() for a, b in zip(begin[order].tolist(), end[order].tolist(), strict=True)]
        short, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
        found = []
        for other, times in groupby(merge(*short)):
            both = sum(1 for _ in times)
            their = int(self._sizes[other])
            needed = -(-percent * (size + their) // (100 + percent))
            if not self.waiting[other] or both + probed < needed or needed > min(size, their):
                continue
            for n, entries in enumerate(long):
                if both + probed - n < needed or both >= needed:
                    break
                at = bisect_left(entries, other)
                both += at < len(entries) and entries[at] == other
            if both >= needed:
                found.append(other)
        return found


def without_singles(items: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items and bounds of the sets without the items that one set alone holds."""
    _, item = np.unique(items, return_inverse=True)
    shared = np.bincount(item)[item] > 1 if len(items) else np.zeros(0, bool)
    return items[shared], np.concatenate([[0], np.cumsum(shared)])[bounds]


def joining_links(items: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all links of similar sets do.

    Every set asks once, and only for sets that no link has reached yet. A group of many near copies is so
    reached by its first few members, and costs no comparison of all its pairs.
    """
    sets, links, reached = Sets(items, bounds, sizes, percent), [], 0
    for first in range(len(sizes)):
        if not sets.waiting[first]:
            continue
        sets.waiting[first], asking, reached = False, [first], reached + 1
        while asking:
            one = asking.pop()
            for other in sets.similar(one):
                sets.waiting[other] = False
                asking.append(other)
                links.append((one, other))
                reached += 1
            if 2 * reached > sets.left:
                sets.compact()
                reached = 0
    return links
