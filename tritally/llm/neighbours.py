"""Maximum inner product search by collision counting: query-aware locality-sensitive hashing (Huang et al., 2015).

Each block's vectors are mapped onto a unit sphere, where a larger inner product means a smaller distance, and sorted
along many random projections. A query defines a window in each sorted array, centred on its own projection. Vectors
that fall in enough windows become candidates and are scored exactly. If the current top k are not yet within the
search radius, the windows are widened without rebuilding the index.

Vectors are range-partitioned into blocks by descending norm (Huang et al., 2018). Every query searches the first
block and uses its k-th score as a lower bound to prune blocks whose maximum norm cannot reach that score. Nothing is
pruned if all norms are equal. Only each query's top k per block are shuffled for the final ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tritally.llm.arrays import from_list_array
from tritally.operators.numbering import number_rows
from tritally.session import materialize, ship_library, get_shuffle_partitions

# Window half-width in radii. This value best separates near from far vectors when their distances are similar.
_WINDOW_RADIUS_FACTOR = 1.5
_MIN_RADIUS = 1e-3
_SPHERE_DIAMETER = 2.0
_RADIUS_PROBES = 32
_NUM_PAGES = 256
# Minimum ratio of the smallest to the largest norm within one index.
_BAND_WIDTH = 0.85
# Prevents floating-point rounding from pruning a tie.
_TOLERANCE_FACTOR = 1 + 1e-9
# Collision counts are stored as uint8.
_MAX_PROJECTIONS = 255
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class SearchSettings:
    """`recall` is the minimum probability of finding a true neighbour. More `projections` mean fewer candidates."""

    recall: float = 0.95
    projections: int = 192
    vectors_per_block: int = 8192
    queries_per_block: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        block_sizes = self.vectors_per_block, self.queries_per_block
        if not (
            0 < self.recall < 1
            and 0 < self.projections <= _MAX_PROJECTIONS
            and min(block_sizes) > 0
        ):
            raise ValueError(f"Cannot search with {self}.")

    def collision_threshold(self) -> int:
        """Return the highest collision count that a vector within the radius reaches with probability `recall`."""
        p = math.erf(_WINDOW_RADIUS_FACTOR / math.sqrt(2))
        n = self.projections
        pmf = (
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits)
            for hits in range(n + 1)
        )
        return sum(cdf <= 1 - self.recall for cdf in accumulate(pmf))


class CollisionIndex:
    """LSH index over vectors of similar norm, sorted along each projection.

    Each sorted array is split into pages, and each page stores a prefix bitset of the vectors before it. A window's
    members are the difference of two bitsets, regardless of its width.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: SearchSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._threshold = settings.collision_threshold()
        norms = _norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [
                vectors / self._scale,
                np.sqrt(np.maximum(1 - (norms / self._scale) ** 2, 0)),
            ]
        )
        directions = np.random.default_rng(settings.seed).standard_normal(
            (settings.projections, augmented.shape[1])
        )
        self._directions = directions[:, :-1]

        projected = directions @ augmented.T
        order = np.argsort(projected, axis=1)
        page_size = -(-len(ids) // _NUM_PAGES)
        self._before_page = _build_prefix_bitsets(order, page_size)
        # Shift the arrays into disjoint ranges and concatenate them, so one binary search finds a window in each.
        bound = (
            np.linalg.norm(directions, axis=1).max()
            + _WINDOW_RADIUS_FACTOR * _SPHERE_DIAMETER
        )
        self._shifts = np.arange(settings.projections) * (2 * bound + 1)
        self._page_starts = (
            np.take_along_axis(projected, order[:, ::page_size], axis=1)
            + self._shifts[:, None]
        ).ravel()

        # Estimate the initial radius from the k-th neighbour distance of a few of the block's own vectors.
        cosines = np.sort(
            vectors[:_RADIUS_PROBES]
            / norms[:_RADIUS_PROBES, None]
            @ augmented[:, :-1].T,
            axis=1,
        )
        self._first_radius = max(
            _cosine_to_euclidean(np.median(cosines[:, -min(k + 1, len(ids))])),
            _MIN_RADIUS,
        )

    def search(
        self, query_id: int, query: np.ndarray, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids and inner products, excluding `query_id`, and the number of vectors verified.

        The search does not expand to find vectors scoring below `min_score`.
        """
        norm = _norms(query[None])[0]
        centres = self._directions @ (query / norm) + self._shifts
        unverified = (self._ids != query_id) & (
            norm * self._scale * _TOLERANCE_FACTOR >= min_score
        )
        max_radius = max(
            _cosine_to_euclidean(min_score / norm / self._scale), _MIN_RADIUS
        )
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        radius = min(self._first_radius, max_radius)
        while unverified.any():
            candidates = np.flatnonzero(unverified & self._colliding(centres, radius))
            unverified[candidates] = False
            top_ids = np.concatenate([top_ids, self._ids[candidates]])
            scores = np.concatenate(
                [scores, np.einsum("vd,d->v", self._vectors[candidates], query)]
            )
            order = np.lexsort((top_ids, -scores))[: self._k]
            top_ids, scores = top_ids[order], scores[order]
            kth_distance = (
                _cosine_to_euclidean(scores[-1] / norm / self._scale)
                if len(top_ids) == self._k
                else math.inf
            )
            if min(kth_distance, max_radius) <= radius:
                break
            radius = min(2 * radius, kth_distance, max_radius)
        return top_ids, scores, int((~unverified).sum())

    def _colliding(self, centres: np.ndarray, radius: float) -> np.ndarray | bool:
        """Return a mask of vectors that meet the collision threshold, or True if the radius spans the sphere."""
        if radius >= _SPHERE_DIAMETER:
            return True
        proj_ids = np.arange(len(centres))
        num_pages = self._before_page.shape[1] - 1
        start = (
            np.searchsorted(self._page_starts, centres - _WINDOW_RADIUS_FACTOR * radius)
            - proj_ids * num_pages
            - 1
        )
        end = (
            np.searchsorted(
                self._page_starts,
                centres + _WINDOW_RADIUS_FACTOR * radius,
                side="right",
            )
            - proj_ids * num_pages
        )
        in_window = np.unpackbits(
            self._before_page[proj_ids, end]
            ^ self._before_page[proj_ids, start.clip(0)],
            axis=1,
        )
        # Counts cannot overflow a byte, so sum eight at a time as uint64.
        collisions = in_window.view(np.uint64).sum(axis=0).view(np.uint8)
        return collisions[: len(self._ids)] >= self._threshold


class BandedIndex:
    """One `CollisionIndex` per norm band of a block, because vectors with much smaller norms cluster on the sphere."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: SearchSettings
    ):
        log_norms = np.log(_norms(vectors))
        bands = np.floor((log_norms - log_norms.max()) / math.log(_BAND_WIDTH))
        band_masks = (bands == band for band in np.unique(bands))
        self._bands = [
            CollisionIndex(ids[mask], vectors[mask], k, settings) for mask in band_masks
        ]
        self._k = k

    def search(
        self, query_id: int, query: np.ndarray, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Run `CollisionIndex.search` on each band by descending norm, raising `min_score` to the k-th best so far."""
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        num_verified = 0
        for band in self._bands:
            vec_ids, band_scores, count = band.search(query_id, query, min_score)
            top_ids = np.append(top_ids, vec_ids)
            scores = np.append(scores, band_scores)
            num_verified = num_verified + count
            order = np.lexsort((top_ids, -scores))[: self._k]
            top_ids, scores = top_ids[order], scores[order]
            min_score = (
                max(min_score, scores[-1]) if len(top_ids) == self._k else min_score
            )
        return top_ids, scores, num_verified


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id`, exact `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id or a vector
    of a different dimension, and returns all eligible vectors if there are fewer than `k`. Ties go to the smaller id.
    Rows are dropped if the id is null or the vector is null, empty, zero, or has a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    ship_library(vectors.sparkSession)
    vectors = materialize(_prepare_vectors(vectors))
    queries = materialize(_prepare_vectors(queries))
    by_norm = number_rows(vectors, [F.desc("norm"), "vec_id"], "place", -1).rows
    block_size = settings.vectors_per_block
    blocks = by_norm.selectExpr(
        "vec_id", "embedding", f"place div {block_size} AS block"
    )
    num_query_blocks = max(1, -(-queries.count() // settings.queries_per_block))

    def search_blocks(vectors_df: DataFrame, queries_df: DataFrame) -> DataFrame:
        def group_by_tile(df: DataFrame, query_block_expr: str) -> GroupedData:
            tiled = df.withColumn("query_block", F.expr(query_block_expr))
            tile_keys = ("block", "query_block")
            return tiled.repartition(
                get_shuffle_partitions(df.sparkSession), *tile_keys
            ).groupBy(*tile_keys)

        def search_tile(block: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_block(block, tile_queries, k, settings), _RESULT_SCHEMA
            )

        replicated_blocks = group_by_tile(
            vectors_df, f"explode(sequence(0L, {num_query_blocks - 1}))"
        )
        tiles = replicated_blocks.cogroup(
            group_by_tile(queries_df, f"pmod(xxhash64(vec_id), {num_query_blocks})")
        )
        return tiles.applyInArrow(
            search_tile, "query_id long, vec_id long, score double"
        )

    first_block_queries = queries.selectExpr(
        "*", "0L AS block", "double('-inf') AS floor"
    )
    matches = materialize(search_blocks(blocks.where("block = 0"), first_block_queries))
    max_norms = (
        by_norm.where(f"place > 0 AND place % {block_size} = 0")
        .select("norm")
        .toArrow()["norm"]
        .to_numpy()
    )
    if len(max_norms):
        matches = matches.union(
            search_blocks(
                blocks.where("block > 0"),
                further_visits(queries, matches, k, max_norms),
            )
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def further_visits(
    queries: DataFrame, matches: DataFrame, k: int, max_norms: np.ndarray
) -> DataFrame:
    """Return one row per query and remaining `block` that could reach its `floor`, the k-th score in `matches`.

    `max_norms` holds the largest norm of each block after the first, which is the norm of its first vector.
    """
    sorted_norms = np.sort(max_norms) * _TOLERANCE_FACTOR

    def count_candidate_blocks(min_norms: pa.Array) -> pa.Array:
        return pa.array(
            len(sorted_norms) - np.searchsorted(sorted_norms, min_norms.to_numpy())
        )

    min_scores = matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.expr(f"if(count(*) = {k}, min(score), NULL) floor")
    )
    with_min_score = queries.join(min_scores, "vec_id", "left").fillna(
        -math.inf, ["floor"]
    )
    with_block_count = with_min_score.withColumn(
        "blocks",
        F.arrow_udf(count_candidate_blocks, "long")(F.col("floor") / F.col("norm")),
    )
    return with_block_count.withColumn(
        "block", F.expr("explode(if(blocks > 0, sequence(1L, blocks), NULL))")
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    is_valid = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    deduplicated = (
        typed.where(f"vec_id IS NOT NULL AND {is_valid}")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    return deduplicated.withColumn(
        "norm", F.expr("aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))")
    )


def _build_prefix_bitsets(order: np.ndarray, page_size: int) -> np.ndarray:
    """Return packed bitsets of the vectors before each page boundary of each sorted array, including its end."""
    num_projections, num_vectors = order.shape
    bits = np.zeros(
        (num_projections, -(-num_vectors // page_size) + 1, -(-num_vectors // 8)),
        np.uint8,
    )
    indices = (
        np.arange(num_projections)[:, None],
        np.arange(num_vectors) // page_size + 1,
        order // 8,
    )
    np.add.at(
        bits.ravel(),
        np.ravel_multi_index(indices, bits.shape),
        (128 >> order % 8).astype(np.uint8),
    )
    for page in range(1, bits.shape[1]):
        bits[:, page] |= bits[:, page - 1]
    return bits


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to its sorted ids and the corresponding matrix of vectors."""
    table = table.sort_by("vec_id")
    values, offsets = from_list_array(table["embedding"].combine_chunks())
    ids, values, dims = table["vec_id"].to_numpy(), values.to_numpy(), np.diff(offsets)
    return {
        dim: (
            ids[dims == dim],
            values[offsets[:-1][dims == dim, None] + np.arange(dim)],
        )
        for dim in np.unique(dims).tolist()
    }


def _search_block(
    block: pa.Table, queries: pa.Table, k: int, settings: SearchSettings
) -> Iterator[pa.RecordBatch]:
    vectors_by_dim = _group_by_dimension(block)
    min_scores = dict(zip(queries["vec_id"].to_pylist(), queries["floor"].to_pylist()))
    for dim, (query_ids, query_vectors) in _group_by_dimension(queries).items():
        if dim in vectors_by_dim:
            index = BandedIndex(*vectors_by_dim[dim], k, settings)
            ids, scores, _ = zip(
                *map(
                    index.search,
                    query_ids,
                    query_vectors,
                    map(min_scores.get, query_ids),
                )
            )
            repeated_query_ids = np.repeat(
                query_ids, [len(match_ids) for match_ids in ids]
            )
            yield pa.record_batch(
                [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_RESULT_SCHEMA,
            )
