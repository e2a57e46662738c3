"""Sort many short suffixes at once by comparing hashes of their prefixes.

Two suffixes first differ where the hashes of their prefixes do, which a binary search finds in a few
steps. A merge sort on such comparisons orders all groups of suffixes side by side: in each round every
suffix looks up its place in the run next to its own. Neighbours in the result are then compared byte
for byte, so a collision of hashes cannot change it.
"""

from __future__ import annotations

import numpy as np

WORD = 8
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def as_words(suffixes: list[bytes], size: int) -> np.ndarray:
    """One row of big-endian words for each suffix, filled up with zero bytes to ``size``."""
    filled = b"".join(s.ljust(size, b"\0") for s in suffixes)
    return np.frombuffer(filled, ">u8").astype(np.uint64).reshape(len(suffixes), size // WORD)


def prefix_hashes(words: np.ndarray) -> np.ndarray:
    """Column n holds a polynomial hash of the first n words of each row."""
    hashes = np.zeros((len(words), words.shape[1] + 1), np.uint64)
    for n, column in enumerate(words.T):
        mixed = (column ^ (column >> np.uint64(31))) * MULTIPLIER
        hashes[:, n + 1] = hashes[:, n] * MULTIPLIER + (mixed ^ (mixed >> np.uint64(29)))
    return hashes


class Suffixes:
    """Suffixes with the hashes of their prefixes; rows are named by number."""

    def __init__(self, suffixes: list[bytes], size: int):
        self.words = as_words(suffixes, size)
        self.sizes = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
        self.hashes = prefix_hashes(self.words)

    def first_difference(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The first word in which each pair of rows differs, or the last word."""
        width = self.words.shape[1]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), width)
        for _ in range(width.bit_length()):
            middle = (low + high + 1) >> 1
            same = self.hashes[a, middle] == self.hashes[b, middle]
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return np.minimum(low, width - 1)

    def after(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray | bool = False) -> np.ndarray:
        """Whether each row of ``a`` sorts after that of ``b``; shorter ones go first, equal ones give ``ties``."""
        at = self.first_difference(a, b)
        x, y = self.words[a, at], self.words[b, at]
        longer = (self.sizes[a] > self.sizes[b]) | ((self.sizes[a] == self.sizes[b]) & ties)
        return (x > y) | ((x == y) & longer)

    def common_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes each pair of rows has in common from the start."""
        at = self.first_difference(a, b)
        different = self.words[a, at] ^ self.words[b, at]
        equal = sum((different >> np.uint64(shift) == 0).astype(np.int64) for shift in range(56, -1, -8))
        return np.minimum(at * WORD + equal, np.minimum(self.sizes[a], self.sizes[b]))

    def in_order(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether no row of ``a`` sorts after that of ``b`` and all prefixes taken for equal are."""
        prefix = np.arange(self.words.shape[1]) < self.first_difference(a, b)[:, None]
        return not (self.after(a, b).any() or ((self.words[a] != self.words[b]) & prefix).any())


def merge_sort(suffixes: Suffixes, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The rows in order within each group; ``first`` and ``stop`` are the bounds of the group at each place."""
    order = np.arange(len(first))
    width, largest = 1, int((stop - first).max(initial=0))
    while width < largest:
        places = np.flatnonzero(stop - first > width)
        offset = places - first[places]
        second = (offset // width) % 2 == 1
        own_run = places - offset % width
        other_run = np.where(second, own_run - width, own_run + width)
        start = np.minimum(other_run, stop[places])
        low, high = start.copy(), np.minimum(other_run + width, stop[places])
        while (searching := np.flatnonzero(low < high)).size:
            middle = (low[searching] + high[searching]) >> 1
            later = suffixes.after(order[places[searching]], order[middle], second[searching])
            low[searching] = np.where(later, middle + 1, low[searching])
            high[searching] = np.where(later, high[searching], middle)
        merged = order.copy()
        merged[np.minimum(own_run, np.where(second, other_run, own_run)) + offset % width + low - start] = order[places]
        order, width = merged, width * 2
    return order


def sort_suffixes(texts: list[bytes], size: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``texts`` within their groups, and how many bytes each shares with the one before.

    ``groups`` is ascending. The first text of a group shares -1 bytes. No text is longer than ``size``.
    """
    suffixes = Suffixes(texts, size)
    border = np.append(True, groups[1:] != groups[:-1])[: len(groups)]
    starts = np.flatnonzero(border)
    counts = np.diff(np.append(starts, len(groups)))
    first = np.repeat(starts, counts)
    order = merge_sort(suffixes, first, first + np.repeat(counts, counts))
    inner = np.flatnonzero(~border)
    if not suffixes.in_order(order[inner - 1], order[inner]):
        # Two different prefixes have one hash: order these texts by their words, and compare those.
        order = np.lexsort([suffixes.sizes, *suffixes.words.T[::-1], groups])
        ranks = [np.unique(suffixes.words[:, : n + 1], axis=0, return_inverse=True)[1] for n in range(size // WORD)]
        suffixes.hashes[:, 1:] = np.stack(ranks, 1)
    shared = np.full(len(groups), -1)
    shared[inner] = suffixes.common_bytes(order[inner - 1], order[inner])
    return order, shared
