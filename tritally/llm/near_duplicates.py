"""Detect near-duplicate documents with a chosen-path set similarity join.

1. Deduplicate identical texts and represent each text by its MinHash tokens.
2. Route the texts through many independent trees, a few levels per Spark round. A node stops splitting when it is
   small, or when its members are too similar for a split to separate them. More trees are added as depth increases,
   to maintain the target recall. Only text ids and node ids are shuffled.
3. Merge leaves with the same minimum id into a candidate bucket (`unit`), whose texts are gathered once and compared
   on their full shingle sets. Texts that only share a template also form large buckets, so those with too many
   unique shingles to reach the threshold are pruned first.
4. Split buckets too large for one task into blocks. A tree of block pairs (tiles) connects most members in linear
   work. Members left outside the largest component are then compared with every block, so no edge is missed.

Tasks return a spanning forest of the similarity graph, never all pairs. Only a very large group of non-matching
texts with almost no unique shingles requires quadratic work, and that is distributed over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm import chosen_path
from tritally.llm.arrays import offsets_to_row_indices, run_starts, to_binary_array
from tritally.llm.corpus import select_with_digest, split_by_verdicts, with_texts
from tritally.llm.frames import explode_range
from tritally.llm.text import Texts, chunk_batches
from tritally.operators.components import find_component_roots
from tritally.operators.relations import join_skewed_groups, union_all
from tritally.session import materialize, ship_library

_LEVELS_PER_ROUND = 4
# A node is too dense to split once its members' mean similarity reaches this fraction of the threshold.
_DENSITY_THRESHOLD = 0.9
_TEXTS_PER_BLOCK = 512
# Above this bucket size, counting shingles is cheaper than pairwise comparison.
_LARGE_BUCKET_THRESHOLD = 32
_PATHS_PER_BATCH = 1 << 17
_PATH_SCHEMA = "node long, id long, likeness float"


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Join configuration. Texts match if the Jaccard similarity of their word shingle sets is at least `similarity`.

    A pair exactly at the threshold is found with probability at least `recall`; pairs below it never match.
    A node is compared exhaustively once it has at most `leaf_size` texts, or reaches depth `most_levels` regardless
    of size. A task compares two blocks of about `block_shingles` shingles each.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.9995
    leaf_size: int = 2048
    most_levels: int = 16
    block_shingles: int = 1 << 19
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.leaf_size, self.block_shingles
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(f"Cannot join with {self}.")

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator(1_000_000)


def near_duplicate_components(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    A text shorter than the shingle size has one shingle. A null or wordless text has none and never matches.
    Long texts are compared in full. Duplicate rows each produce an output row. Rows with a null id match normally, and
    `component_id` is null only if the component has no other id. Extra columns are ignored; empty input yields no rows.
    """
    sketches = _compute_minhash_sketches(docs, settings)
    clusters = _cluster_distinct_texts(docs, sketches, settings)
    rows = join_skewed_groups(
        sketches.select("doc_id", "digest"), clusters, "digest", F.col("doc_id")
    )
    return rows.selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles > 0, component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the minimum id, preserving all its columns.

    Edge cases follow `near_duplicate_components`, so all rows without words are kept. Ties on id are broken by the
    smallest digest, and ties on both id and text are broken arbitrarily.
    """
    clusters = _cluster_distinct_texts(
        docs, _compute_minhash_sketches(docs, settings), settings
    )
    candidates, passthrough = split_by_verdicts(
        docs, clusters.where("n_shingles > 0 AND (members > 1 OR NOT stays)")
    )
    representatives = candidates.where(
        "stays AND row.doc_id <=> component_id"
    ).dropDuplicates(["digest"])
    return union_all(
        rows.select("row")
        for rows in (passthrough, candidates.where("stays IS NULL"), representatives)
    ).select("row.*")


def _compute_minhash_sketches(
    docs: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compute each row's shingle count and MinHash tokens, and assign it a unique `id`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = chosen_path.build_shingle_sets(
                Texts.of(chunk["text"]), settings.shingle_words
            )
            tokens = chosen_path.compute_minhash_tokens(
                shingles, offsets, settings.seed
            )
            packed_tokens = to_binary_array(
                tokens, np.arange(chunk.num_rows + 1) * chosen_path.NUM_MINHASH_TOKENS
            )
            with_counts = chunk.drop_columns(["text"]).append_column(
                "n_shingles", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("tokens", packed_tokens)

    ship_library(docs.sparkSession)
    rows = select_with_digest(docs).withColumn("n_bytes", F.octet_length("text"))
    sketches = rows.mapInArrow(
        sketch_batches,
        "doc_id long, digest binary, n_bytes int, n_shingles long, tokens binary",
    )
    return materialize(sketches.withColumn("id", F.monotonically_increasing_id()))


def _cluster_distinct_texts(
    docs: DataFrame, sketches: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return each distinct text's row count (`members`), `component_id` and representative flag (`stays`)."""
    min_aggs = [
        F.min(name).alias(name)
        for name in ("id", "doc_id", "n_bytes", "n_shingles", "tokens")
    ]
    texts = materialize(
        sketches.groupBy("digest").agg(F.count("*").alias("members"), *min_aggs)
    )
    buckets = _units(texts.where("n_shingles > 0").select("id", "tokens"), settings)
    buckets = _prune_isolated_texts(docs, texts, materialize(buckets), settings)
    texts_with_roots = _with_roots(
        texts.drop("tokens"), _find_verified_components(docs, texts, buckets, settings)
    )

    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "leader"
    )
    components = materialize(
        texts_with_roots.groupBy("root")
        .agg(F.count("*").alias("members"), representative)
        .where("members > 1")
    )
    clustered = join_skewed_groups(
        texts_with_roots.withColumnRenamed("members", "copies"),
        components,
        "root",
        F.col("id"),
        "left",
    )
    return materialize(
        clustered.selectExpr(
            "digest",
            "copies AS members",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(leader.digest = digest, true) AS stays",
        )
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )


def _units(texts: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Build the trees and return each text's `id` with the bucket (`unit`) of every non-singleton leaf it is in."""
    is_sparse = f"likeness < {_DENSITY_THRESHOLD * settings.similarity} * members"
    should_split = F.expr(
        f"members > {settings.leaf_size} AND depth < {settings.most_levels} AND {is_sparse}"
    )
    # Start with enough trees for two rounds, so most corpora never need more.
    leaves = []
    frontier = []
    n_trees = 0
    depth = 2 * _LEVELS_PER_ROUND
    while depth:
        required_trees = max(
            n_trees,
            chosen_path.min_trees_for_recall(
                settings.similarity, depth, settings.recall
            ),
        )
        new_trees = (
            [_init_trees(texts, range(n_trees, required_trees), settings)]
            if required_trees > n_trees
            else []
        )
        paths = union_all(frontier + new_trees)
        n_trees = required_trees
        nodes = paths.groupBy("node").agg(
            F.count("*").alias("members"),
            F.min("id").alias("unit"),
            F.max("depth").alias("depth"),
            F.sum("likeness").alias("likeness"),
        )
        nodes = materialize(nodes.where("members > 1"))
        node_members = join_skewed_groups(
            paths.select("node", "id"), nodes, "node", F.col("id")
        )
        node_members = node_members.select(
            "id", "unit", "depth", F.when(should_split, F.col("node")).alias("node")
        )
        node_members = materialize(node_members.distinct())
        leaves.append(node_members.where("node IS NULL"))
        frontier = [
            _split_large_nodes(node_members.where("node IS NOT NULL"), texts, settings)
        ]
        depth = (
            nodes.where(should_split)
            .select(F.max("depth") + _LEVELS_PER_ROUND)
            .first()[0]
        )
    return union_all(leaves).select("unit", "id").distinct()


def _token_matrix(column: pa.Array) -> np.ndarray:
    return (
        Texts.of(column)
        .data.view(chosen_path.TOKEN_DTYPE)
        .reshape(-1, chosen_path.NUM_MINHASH_TOKENS)
    )


def _paths(
    batch: pa.RecordBatch,
    nodes: np.ndarray,
    rows: np.ndarray,
    likeness: np.ndarray,
    settings: SimilarityJoinSettings,
) -> pa.RecordBatch:
    tokens = _token_matrix(batch["tokens"])
    nodes, rows = chosen_path.descend(
        nodes, rows, tokens, _LEVELS_PER_ROUND, settings.similarity
    )
    return pa.record_batch(
        {
            "node": nodes.view(np.int64),
            "id": batch["id"].take(rows),
            "likeness": likeness[rows],
        }
    )


def _init_trees(
    texts: DataFrame, tree_ids: range, settings: SimilarityJoinSettings
) -> DataFrame:
    """Route all texts through the first levels of the given new trees."""

    def generate_initial_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_rows = batch.num_rows
            trees_per_batch = max(1, _PATHS_PER_BATCH // max(n_rows, 1))
            for start in range(0, len(tree_ids), trees_per_batch):
                roots = chosen_path.root_nodes(
                    tree_ids[start : start + trees_per_batch], settings.seed
                )
                rows = np.repeat(np.arange(n_rows), len(roots))
                yield _paths(
                    batch,
                    np.tile(roots, n_rows),
                    rows,
                    np.zeros(n_rows, np.float32),
                    settings,
                )

    return texts.mapInArrow(generate_initial_paths, _PATH_SCHEMA).withColumn(
        "depth", F.lit(_LEVELS_PER_ROUND)
    )


def _split_large_nodes(
    members: DataFrame, texts: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Split large nodes further. `likeness` is a member's estimated similarity to the node's minimum-id text (pivot)."""

    def extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = (
                _token_matrix(batch["tokens"]) == _token_matrix(batch["pivot"])
            ).mean(axis=1, dtype=np.float32)
            nodes = batch["node"].to_numpy().view(np.uint64)
            depths = batch["depth"].to_numpy()
            for depth in np.unique(depths):
                rows = np.flatnonzero(depths == depth)
                paths = _paths(batch, nodes[rows], rows, similarity, settings)
                yield paths.append_column(
                    "depth",
                    pa.array(np.full(paths.num_rows, depth + _LEVELS_PER_ROUND)),
                )

    bucket_sizes = members.groupBy("unit").agg(F.count("*").alias("members"))
    pivots = bucket_sizes.join(
        texts.selectExpr("id AS unit", "tokens AS pivot"), "unit"
    )
    with_tokens = join_skewed_groups(
        members, pivots, "unit", F.col("id"), sizes=bucket_sizes
    ).join(texts, "id")
    return with_tokens.mapInArrow(extend_paths, f"{_PATH_SCHEMA}, depth int")


def _prune_isolated_texts(
    docs: DataFrame,
    texts: DataFrame,
    buckets: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Remove texts from large buckets if too few of their shingles occur in any other text in those buckets.

    The shared fraction is an upper bound on Jaccard similarity, so no edge is lost. Work is linear in the shingle count.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingles, offsets = chosen_path.build_shingle_sets(
                Texts.of(chunk["text"]), settings.shingle_words
            )
            codes, uniques = pd.factorize(shingles.view(np.int64))
            row_indices = np.empty(len(uniques), np.int64)
            row_indices[codes] = offsets_to_row_indices(offsets)
            yield pa.record_batch(
                {
                    "shingle": uniques,
                    "texts": np.bincount(codes),
                    "id": chunk["id"].take(row_indices),
                }
            )

    large_buckets = materialize(
        buckets.groupBy("unit")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > _LARGE_BUCKET_THRESHOLD)
    )
    if large_buckets.isEmpty():
        return buckets
    members_with_sizes = join_skewed_groups(
        buckets, large_buckets, "unit", F.col("id"), "left"
    )
    candidates = texts.select("id", "digest", "n_shingles").join(
        members_with_sizes.where("members IS NOT NULL"), "id", "semi"
    )
    candidates = materialize(candidates)
    by_shingle = (
        with_texts(candidates, docs)
        .mapInArrow(count_shingles, "shingle long, texts long, id long")
        .groupBy("shingle")
    )
    unique_counts = (
        by_shingle.agg(F.sum("texts").alias("texts"), F.min("id").alias("id"))
        .where("texts = 1")
        .groupBy("id")
        .count()
    )
    numerator, denominator = settings.threshold.as_integer_ratio()
    isolated_texts = unique_counts.join(candidates, "id").where(
        f"(n_shingles - count) * {denominator} < n_shingles * {numerator}"
    )
    members_with_flags = members_with_sizes.join(
        isolated_texts.selectExpr("id", "true AS is_loner"), "id", "left"
    )
    return members_with_flags.where("members IS NULL OR is_loner IS NULL").select(
        "unit", "id"
    )


def _find_verified_components(
    docs: DataFrame,
    texts: DataFrame,
    buckets: DataFrame,
    settings: SimilarityJoinSettings,
) -> DataFrame:
    """Verify the candidates in each bucket by exact similarity and return the resulting connected components."""
    # Weight is the fraction of a block a text occupies. Repetitive texts have few shingles, but their bytes must fit too.
    min_shingles = settings.block_shingles // _TEXTS_PER_BLOCK
    weight = F.expr(
        f"greatest(n_shingles, n_bytes div 8, {min_shingles}) / {settings.block_shingles}"
    )
    members = materialize(
        buckets.join(texts.select("id", "digest", weight.alias("weight")), "id")
    )
    bucket_sizes = members.groupBy("unit").agg(
        F.count("*").alias("members"), F.ceil(F.sum("weight")).alias("blocks")
    )
    bucket_sizes = materialize(bucket_sizes)
    members_with_sizes = join_skewed_groups(members, bucket_sizes, "unit", F.col("id"))

    # Tile t holds block t and its parent, in a tree in which block b has the children 16 b + 1 to 16 b + 16.
    tile_indices_sql = "array_prepend(filter(sequence(16 * block + 1, 16 * block + 16), t -> t < blocks), block)"
    tiles = members_with_sizes.withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    tiles = tiles.withColumn("t", F.explode(F.expr(tile_indices_sql))).withColumn(
        "tile", F.xxhash64("unit", "t")
    )
    roots = find_component_roots(
        _find_similarity_edges(
            with_texts(tiles.select("tile", "id", "digest"), docs, members), settings
        )
    )
    if bucket_sizes.where("blocks > 1").isEmpty():
        return roots

    tiles = materialize(
        _build_residual_tiles(
            materialize(_with_roots(members_with_sizes.where("blocks > 1"), roots))
        )
    )
    return (
        roots
        if tiles.isEmpty()
        else find_component_roots(
            roots.union(_find_similarity_edges(with_texts(tiles, docs), settings))
        )
    )


def _build_residual_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its bucket's largest component with every other member."""
    component_sizes = members.groupBy("unit", "root").agg(
        F.count("*").alias("members"), F.sum("weight").alias("weight")
    )
    bucket_stats = component_sizes.groupBy("unit").agg(
        F.sum("members").alias("members"),
        F.expr("max(struct(weight, root)).root AS main_root"),
        F.expr("ceil(max(weight)) AS main_blocks"),
        F.expr("ceil(sum(weight) - max(weight)) AS other_blocks"),
    )
    disconnected_buckets = materialize(bucket_stats.where("other_blocks > 0"))
    members_with_stats = join_skewed_groups(
        members.select("unit", "id", "digest", "root"),
        disconnected_buckets,
        "unit",
        F.col("id"),
    )
    block_sql = "if(root = main_root, other_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), other_blocks))"
    n_partners = F.expr("other_blocks + if(root = main_root, 0, main_blocks)")
    block_pairs = explode_range(
        members_with_stats.withColumn("block", F.expr(block_sql)), n_partners, "partner"
    )
    return block_pairs.selectExpr(
        "xxhash64(unit, least(block, partner), greatest(block, partner)) AS tile",
        "id",
        "digest",
    )


def _find_similarity_edges(
    tiles: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compare all texts in each tile and emit an edge from each to the minimum id in its tile-local component."""
    threshold = settings.threshold

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch_by_tile(chunk_batches(batches)):
            shingles, offsets = chosen_path.build_shingle_sets(
                Texts.of(chunk["text"]), settings.shingle_words
            )
            roots = np.arange(chunk.num_rows)
            for start, end in pairwise(
                [*run_starts(chunk["tile"].to_numpy()), chunk.num_rows]
            ):
                bounds = offsets[start : end + 1]
                roots[start:end] = start + chosen_path.find_exact_components(
                    shingles[bounds[0] : bounds[-1]], bounds - bounds[0], threshold
                )
            non_roots = np.flatnonzero(roots != np.arange(chunk.num_rows))
            yield pa.record_batch(
                {
                    "node": chunk["id"].take(non_roots),
                    "root": chunk["id"].take(roots[non_roots]),
                }
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(compare_tiles, "node long, root long")
    )


def _rebatch_by_tile(chunks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks sorted by tile so that no tile spans multiple batches."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunks:
        last_tile_start = run_starts(chunk["tile"].to_numpy())[-1]
        if last_tile_start > 0 or buffer and buffer[-1]["tile"][-1] != chunk["tile"][0]:
            yield pa.concat_batches([*buffer, chunk.slice(0, last_tile_start)])
            buffer = []
        buffer.append(chunk.slice(last_tile_start))
    if buffer:
        yield pa.concat_batches(buffer)
