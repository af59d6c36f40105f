"""A suffix array and a wavelet tree for range queries over it. All queries are vectorized."""

from __future__ import annotations

import numpy as np

from tritally.llm.arrays import lengths_to_offsets, run_starts

NO_SUCCESSOR = 1 << 62


class SuffixArray:
    """Suffix array of an integer sequence, built by prefix doubling and stored in `order`.

    Only suffixes that are still tied are re-sorted. Ranks are kept for every level, at four bytes per symbol, because
    they identify the substrings of length 1, 2, 4 and so on. `levels` counts the lengths with a repeated substring.
    """

    def __init__(self, symbols: np.ndarray):
        self.order = np.argsort(symbols).astype(np.int32)
        self._ranks: list[np.ndarray] = []
        # A rank is the first index in `order` among suffixes with the same prefix. The empty suffix sorts first.
        ranks = np.full(len(symbols) + 1, -1, np.int32)
        indices = np.arange(len(symbols))
        keys = symbols[self.order]
        while True:
            group_starts = run_starts(keys)
            group_sizes = np.diff(group_starts, append=len(keys))
            ranks[self.order[indices]] = np.repeat(indices[group_starts], group_sizes)
            indices = indices[np.repeat(group_sizes > 1, group_sizes)]
            if not len(indices):
                break
            tied = self.order[indices]
            keys = (
                ranks[tied].astype(np.int64) << 32
                | ranks[tied + (1 << self.levels)] + 1
            )
            sort_order = np.argsort(keys)
            self.order[indices], keys = tied[sort_order], keys[sort_order]
            self._ranks.append(ranks.copy())

    def __len__(self) -> int:
        return len(self.order)

    @property
    def levels(self) -> int:
        """The number of stored rank levels. No substring of length `2 ** levels` occurs twice."""
        return len(self._ranks)

    def occurrences(
        self, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range in `order` of the suffixes that begin with the `2 ** level` symbols at each start."""
        ranks = self._ranks[level][:-1]
        low = ranks[starts].astype(np.int64)
        return low, low + np.bincount(ranks)[low]

    def periodic_stretch(
        self, positions: np.ndarray, period: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds of the maximal run with `period` that contains the `period` symbols at each position."""
        start, last = positions.copy(), positions.copy()
        for level in reversed(range(self.levels)):
            ranks, length = self._ranks[level], 1 << level
            last += length * (ranks[last] == ranks[last + period])
            candidate_start = np.maximum(start - length, 0)
            start -= length * (
                (start >= length)
                & (ranks[candidate_start] == ranks[candidate_start + period])
            )
        return start, last + period


class _RankBitVector:
    """A bit vector with rank queries (the number of set bits before a position), using two bits per position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )


class WaveletTree:
    """A wavelet tree for range successor queries over a permutation.

    Each level partitions the values by one bit, most significant first. A level's nodes are concatenated into one bit
    vector, left children before right (the wavelet matrix layout of Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._levels: list[tuple[int, _RankBitVector]] = []
        for shift in reversed(range(len(values).bit_length())):
            is_set = values & (1 << shift) != 0
            self._levels.append((1 << shift, _RankBitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `min_value` in the index range `[low, high)`, or `NO_SUCCESSOR` if none."""
        ranges = np.stack([low, high])
        n_smaller = self._count_below(ranges, np.minimum(min_value, self._size))
        exists = n_smaller < high - low
        successors = np.full(len(low), NO_SUCCESSOR)
        successors[exists] = self._select(ranges[:, exists], n_smaller[exists])
        return successors

    def _count_below(self, ranges: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(limit), np.int64)
        for bit, level in self._levels:
            left, right = _child_ranges(level, ranges)
            goes_right = limit & bit != 0
            count += goes_right * (left[1] - left[0])
            ranges = np.where(goes_right, right, left)
        return count

    def _select(self, ranges: np.ndarray, rank: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rank), np.int64)
        for bit, level in self._levels:
            left, right = _child_ranges(level, ranges)
            goes_right = rank >= left[1] - left[0]
            rank = rank - goes_right * (left[1] - left[0])
            value += goes_right * bit
            ranges = np.where(goes_right, right, left)
        return value


def _child_ranges(
    level: _RankBitVector, ranges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each range to its left (0 bit) and right (1 bit) child ranges on the next level."""
    ones = level.ones_before(ranges)
    return ranges - ones, level.zeros + ones
