"""Recompression (Jeż, 2015): parse word sequences so that identical passages share their interior symbols.

Each round first replaces every run of one symbol with a new symbol (block compression). It then partitions the
alphabet into left and right symbols and replaces every adjacent left-right pair with a new symbol (pair compression).
A symbol's name is a hash of what it replaces, and its side is one bit of that hash, so all tasks in a job assign the
same names without sharing a dictionary.

Each symbol also carries its context: the range of words that determined how it was formed. Wherever those words
recur, the symbol recurs, which makes the search exact rather than probabilistic. It also gives every word range a
canonical signature: the top-level symbols whose contexts lie inside it, plus the few remaining words at its edges.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from tritally.llm.arrays import (
    combine_hashes,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    run_starts,
)

# Target fraction of a window spanned by a top-level symbol's context. Higher values make anchors more selective,
# but each anchor covers fewer windows.
_CONTEXT_FRACTION = 0.6
_ANCHOR_LEVELS = 2
# Two odd multipliers with long periods modulo 2 ** 64.
_HASH_BASES = (0xD1342543DE82EF95, 0x5851F42D4C957F2D)


class ParseLevel(NamedTuple):
    """One level of the parse. Symbol `i` starts at word `places[i]` and has context `[firsts[i], ends[i])`."""

    names: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> ParseLevel:
        """Build the word level. A sentinel at each end, outside every window, represents the surrounding text."""
        positions = np.arange(-1, len(hashes) + 1, dtype=np.int32)
        return cls(np.pad(hashes, 1), positions, positions, positions + 1)

    def with_runs_named(self) -> ParseLevel:
        """Apply block compression. A run's context includes both neighbours, since they determine its boundaries."""
        starts = run_starts(self.names)
        lengths = np.diff(starts, append=len(self.names))
        names = self.names[starts]
        runs = np.flatnonzero(lengths > 1)
        names[runs] = combine_hashes(names[runs], lengths[runs].view(np.uint64))
        return self._depending_on(names, starts, starts - 1, starts + lengths)

    def with_pairs_named(self, round_no: int) -> ParseLevel:
        """Apply pair compression. A pair depends on both halves, and an unpaired symbol on its candidate partner."""
        is_left = self.names & np.uint64(1 << round_no) != 0
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        names = self.names[starts]
        pairs = np.flatnonzero(is_pair_start[starts])
        names[pairs] = combine_hashes(names[pairs], self.names[starts[pairs] + 1])
        last = starts + is_left[starts]
        return self._depending_on(names, starts, last - 1, last)

    def _depending_on(
        self, names: np.ndarray, starts: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> ParseLevel:
        context = self.firsts.take(first, mode="clip"), self.ends.take(
            last, mode="clip"
        )
        return ParseLevel(names, self.places[starts], *context)


def rounds_for_window(window: int) -> int:
    """Return the round count for a window size. After `k` rounds a context spans about `9 * (4 / 3) ** k - 8` words."""
    return max(0, round(math.log((_CONTEXT_FRACTION * window + 8) / 9, 4 / 3)))


def parse(hashes: np.ndarray, window: int) -> list[ParseLevel]:
    """Run recompression for the given window size and return the top parse levels, highest first."""
    levels = [ParseLevel.of_words(hashes)]
    for round_no in range(rounds_for_window(window)):
        levels = [
            levels[0].with_runs_named().with_pairs_named(round_no),
            *levels[: _ANCHOR_LEVELS - 1],
        ]
    return levels


def spellings(
    hashes: np.ndarray, top: ParseLevel, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return the signature of each word range as two 64-bit hashes. Only identical ranges share both.

    Each is a polynomial hash of the range's top-level symbols and edge words, weighted by offset from its start.
    """
    first = np.searchsorted(top.firsts, starts)
    stop = np.maximum(np.searchsorted(top.ends, ends, side="right"), first)
    left, right = (
        np.where(stop > first, top.places.take(idx, mode="clip"), starts)
        for idx in (first, stop)
    )
    signature_parts = []
    for base in _HASH_BASES:
        powers, inverses = (
            _powers(factor, len(hashes) + 1)
            for factor in (base, pow(base, -1, 1 << 64))
        )
        word_cumsum = np.cumsum(
            np.pad(mix64(hashes + np.uint64(base)) * powers[:-1], (1, 0))
        )
        symbol_cumsum = np.cumsum(
            np.pad(mix64(top.names + np.uint64(base)) * powers[top.places], (1, 0))
        )
        edges = (
            word_cumsum[left]
            - word_cumsum[starts]
            + word_cumsum[ends]
            - word_cumsum[right]
        )
        signature_parts.append(
            (
                (edges + symbol_cumsum[stop] - symbol_cumsum[first]) * inverses[starts]
            ).view(np.int64)
        )
    return signature_parts


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


def window_anchors(
    hashes: np.ndarray, window: int, levels: list[ParseLevel] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor index of the window starting at each word (-1 if none), and the hash of each anchor.

    The anchor is the minimum-hash symbol among the highest-level symbols whose full context lies in the window; its
    hash includes that context. It depends only on the window's words, so identical windows have identical anchors,
    and adjacent windows usually share one. Pass `levels` to reuse an existing result of `parse`.
    """
    anchors = np.full(len(hashes), -1, np.int32)
    anchor_hashes = np.empty(0, np.uint64)
    prefix_sums = np.cumsum(np.pad(hashes, (1, 0)))
    for names, _, ctx_starts, ctx_ends in levels or parse(hashes, window):
        # A symbol can anchor the windows in `[low, high)`. It is needed only if one of them has no anchor yet.
        low = np.maximum(ctx_ends - window, 0)
        high = np.clip(ctx_starts + 1, 0, max(len(hashes) - window + 1, 0))
        unanchored_cumsum = lengths_to_offsets(anchors < 0)
        needed = np.flatnonzero(unanchored_cumsum[high] > unanchored_cumsum[low])
        names = combine_hashes(
            names[needed],
            prefix_sums[ctx_ends[needed]] - prefix_sums[ctx_starts[needed]],
        )
        starts, lengths = _find_min_hash_ranges(names, low[needed], high[needed])
        windows = expand_ranges(starts, lengths)
        ids = np.repeat(len(anchor_hashes) + np.arange(len(names)), lengths)
        is_unanchored = anchors[windows] < 0
        anchors[windows[is_unanchored]], anchor_hashes = ids[
            is_unanchored
        ], np.concatenate([anchor_hashes, names])
    return anchors, anchor_hashes


def _find_min_hash_ranges(
    hashes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of the subrange where each range has the minimum hash. Both bounds must be sorted."""
    starts, ends = low.copy(), high.copy()
    for lag in count(1):
        if not (low[lag:] < high[:-lag]).any():
            return starts, np.maximum(ends - starts, 0)
        earlier_is_min = hashes[:-lag] <= hashes[lag:]
        np.maximum(starts[lag:], high[:-lag] * earlier_is_min, out=starts[lag:])
        np.minimum(
            ends[:-lag], low[lag:] + high[:-lag] * earlier_is_min, out=ends[:-lag]
        )
