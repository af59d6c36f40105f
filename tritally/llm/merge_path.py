"""Compute overlaps between two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a monotonic path through a grid. A binary search along a
cross diagonal finds where the path intersects it, without running the merge. Evenly spaced diagonals therefore split
the merge into independent partitions of equal work, regardless of token or text length. All partitions advance in
lockstep using vectorized numpy operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tritally.llm.arrays import lengths_to_offsets

MERGE_PARTITION_SIZE = 128


class Overlaps(NamedTuple):
    """Token overlaps in byte order: token `a` of A overlaps token `b` of B by `n_bytes`, in alignment group `group`."""

    a: np.ndarray
    b: np.ndarray
    n_bytes: np.ndarray
    group: np.ndarray


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal `d`, return how many of the first `d` merged end offsets come from A. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_before = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[is_before]] = middle[is_before] + 1
        high[active[~is_before]] = middle[~is_before]
    return low


def compute_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = MERGE_PARTITION_SIZE
) -> Overlaps:
    """Merge two ascending lists of end offsets with the same final offset. Each shared boundary ends a group."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), partition_size)
    a_idx = find_diagonal_splits(a_ends, b_ends, diagonals)
    b_idx = diagonals - a_idx
    # Pad with the final offset so the last partition emits empty overlaps until the others finish.
    a_bounds, b_bounds = (
        np.pad(np.append(0, ends), (0, partition_size), "edge")
        for ends in (a_ends, b_ends)
    )
    prev_end = np.maximum(a_bounds[a_idx], b_bounds[b_idx])
    group_counts = np.zeros(len(diagonals), np.int32)

    overlaps = Overlaps(
        *np.empty((len(Overlaps._fields), partition_size, len(diagonals)), np.int32)
    )
    for step in range(partition_size):
        a_end = a_bounds[1:][a_idx]
        b_end = b_bounds[1:][b_idx]
        end = np.minimum(a_end, b_end)
        advance_a = a_end <= b_end
        for column, values in zip(
            overlaps, (a_idx, b_idx, end - prev_end, group_counts)
        ):
            column[step] = values
        group_counts += a_end == b_end
        a_idx += advance_a
        b_idx += ~advance_a
        prev_end = end

    # Convert partition-local group ids to global ids. A partition's group 0 continues the previous open group.
    overlaps.group[:] += lengths_to_offsets(group_counts)[:-1].astype(np.int32)
    has_overlap = overlaps.n_bytes.T > 0
    return Overlaps(*(column.T[has_overlap] for column in overlaps))
