"""NumPy routines for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is reduced to a signature of `NUM_MINHASH_TOKENS` MinHash tokens; two sets match at each position with
probability equal to their Jaccard similarity. Each tree node samples a few token positions and routes its sets to
child nodes keyed by their tokens at those positions. A node samples `1 / similarity` positions on average, so a pair at
the threshold shares one node per level in expectation, while less similar pairs become ever less likely to collide.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd

from tritally.llm.arrays import (
    combine_hashes,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    window_hashes,
)
from tritally.llm.text import Texts

NUM_MINHASH_TOKENS = 128
TOKEN_DTYPE = np.dtype("<u2")
_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes as a ragged array. ASCII letters are lowercased.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    texts = texts.ascii_lowered()
    words = texts.words()
    padded_hashes = np.insert(
        texts.hashes(words.starts, words.ends),
        np.repeat(words.offsets[1:], width - 1),
        0,
    )
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_starts = words.offsets[:-1] + np.arange(len(counts)) * (width - 1)
    shingles = window_hashes(padded_hashes, width)[expand_ranges(text_starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def compute_minhash_tokens(
    shingles: np.ndarray, offsets: np.ndarray, seed: int
) -> np.ndarray:
    """Return each set's MinHash signature: the low bits of its minimum under `NUM_MINHASH_TOKENS` permutations."""
    multipliers = np.random.default_rng(seed).integers(
        1 << 32, size=NUM_MINHASH_TOKENS, dtype=np.uint32
    ) | np.uint32(1)
    elements = shingles.astype(np.uint32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    tokens = np.zeros((len(offsets) - 1, NUM_MINHASH_TOKENS), TOKEN_DTYPE)
    permuted = np.empty_like(elements)
    for position, multiplier in enumerate(multipliers):
        np.multiply(elements, multiplier, out=permuted)
        tokens[non_empty_rows, position] = np.minimum.reduceat(
            permuted, offsets[non_empty_rows]
        )
    return tokens


def root_nodes(tree_ids: range, seed: int) -> np.ndarray:
    """Return the root node hash of each tree."""
    return combine_hashes(
        mix64(np.array(tree_ids, np.uint64) + np.uint64(1)), np.uint64(seed)
    )


def descend(
    nodes: np.ndarray,
    row_indices: np.ndarray,
    tokens: np.ndarray,
    levels: int,
    similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (node, row index) pairs `levels` deeper, given that row `row_indices[i]` of `tokens` is in `nodes[i]`."""
    min_branches, extra_branch_prob = divmod(1 / similarity, 1)
    for _ in range(levels):
        branch_counts = int(min_branches) + (
            nodes >> np.uint64(32) < extra_branch_prob * 2**32
        )
        branches = combine_hashes(
            np.repeat(nodes, branch_counts),
            expand_ranges(np.ones_like(branch_counts), branch_counts).view(np.uint64),
        )
        row_indices = np.repeat(row_indices, branch_counts)
        nodes = combine_hashes(
            branches, tokens[row_indices, branches % np.uint64(NUM_MINHASH_TOKENS)]
        )
    return nodes, row_indices


def min_trees_for_recall(similarity: float, depth: int, recall: float) -> int:
    """Return the minimum tree count for a pair at the threshold to share a node at `depth` with probability `recall`.

    All trees use the same MinHash signature, so the probability is conditioned on each possible number of matching tokens.
    """
    min_branches, extra_branch_prob = divmod(1 / similarity, 1)
    match_counts = np.arange(1, NUM_MINHASH_TOKENS + 1)
    match_count_probs = [
        math.comb(NUM_MINHASH_TOKENS, n)
        * similarity**n
        * (1 - similarity) ** (NUM_MINHASH_TOKENS - n)
        for n in match_counts.tolist()
    ]
    collision_prob = np.ones(NUM_MINHASH_TOKENS)
    for _ in range(depth):
        branch_miss_prob = 1 - match_counts / NUM_MINHASH_TOKENS * collision_prob
        collision_prob = 1 - branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    return next(
        num_trees
        for num_trees in count(1)
        if np.dot(match_count_probs, (1 - collision_prob) ** num_trees) <= 1 - recall
    )


def find_exact_components(
    shingles: np.ndarray, offsets: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Label each set with the smallest index in its connected component, using exact pairwise Jaccard similarity."""
    sizes = np.diff(offsets)
    shingle_codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(shingle_codes) > 1
    shared_indices = np.flatnonzero(is_shared[shingle_codes])
    rows = offsets_to_row_indices(offsets)[shared_indices]
    columns = (np.cumsum(is_shared) - 1)[shingle_codes[shared_indices]]

    intersection_sizes = np.diag(sizes)
    num_shared = int(is_shared.sum())
    block_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for block_start in range(0, num_shared, block_size):
        incidence_matrix = np.zeros(
            (len(sizes), min(block_size, num_shared - block_start)), np.float32
        )
        in_block = (columns >= block_start) & (columns < block_start + block_size)
        incidence_matrix[rows[in_block], columns[in_block] - block_start] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    adjacency = (
        intersection_sizes * similarity.denominator
        >= (sizes[:, None] + sizes - intersection_sizes) * similarity.numerator
    )

    labels = adjacency.argmax(axis=1)
    while True:
        new_labels = np.where(adjacency, labels, len(sizes)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
