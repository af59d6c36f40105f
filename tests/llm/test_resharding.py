"""Test that resharding minimises data movement, rewrites files only when necessary, and preserves all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_documents
from tritally.llm.flow import Transfer, plan_transfers
from tritally.llm.resharding import ShardedTable, equal_capacities, reshard

SIZES = st.dictionaries(st.integers(0, 7), st.integers(0, 50))


@settings(max_examples=300)
@given(SIZES, SIZES)
def test_plan_meets_lower_bounds_on_moved_and_cross_site_bytes(sizes, capacities):
    assume(sum(sizes.values()) <= sum(capacities.values()))
    sites = {shard: "ab"[shard % 2] for shard in range(8)}
    transfers = plan_transfers(sizes, capacities, sites)
    final_sizes = Counter(sizes)
    for src, dst, size in transfers:
        final_sizes.update({src: -size, dst: size})
    assert all(
        0 <= size <= capacities.get(shard, 0) for shard, size in final_sizes.items()
    )

    surplus = [sizes.get(shard, 0) - capacities.get(shard, 0) for shard in sites]
    assert sum(size for _, _, size in transfers) == sum(
        max(size, 0) for size in surplus
    )
    cross_site_bytes = sum(
        size for src, dst, size in transfers if sites[src] != sites[dst]
    )
    assert cross_site_bytes == max(sum(surplus[::2]), 0) + max(sum(surplus[1::2]), 0)


@settings(max_examples=60)
@given(
    st.dictionaries(st.integers(0, 3), st.integers(0, 2)),
    st.dictionaries(st.integers(1, 4), st.integers(0, 4)),
)
def test_plan_cost_matches_brute_force_minimum(sizes, capacities):
    assume(sum(sizes.values()) <= min(6, sum(capacities.values())))
    sites = {shard: "ab"[shard % 2] for shard in range(5)}
    source_shards = list(Counter(sizes).elements())

    def compute_cost(transfers: list[tuple[int, int, int]]) -> tuple[int, int]:
        cross_site_bytes = sum(
            size for src, dst, size in transfers if sites[src] != sites[dst]
        )
        return sum(size for src, dst, size in transfers if src != dst), cross_site_bytes

    placements = (
        placement
        for placement in product(capacities, repeat=len(source_shards))
        if not Counter(placement) - Counter(capacities)
    )
    min_cost = min(
        compute_cost([(src, dst, 1) for src, dst in zip(source_shards, placement)])
        for placement in placements
    )
    assert compute_cost(plan_transfers(sizes, capacities, sites)) == min_cost


def test_plan_scales_to_thousands_of_shards_and_rejects_insufficient_capacity():
    transfers = plan_transfers(
        dict.fromkeys(range(3000), 3001), dict.fromkeys(range(3001), 3000)
    )
    assert transfers == [Transfer(shard, 3000, 1) for shard in range(3000)]
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 5}, {0: 2, 1: 2})


def test_rewrites_only_files_spanning_a_block_boundary(spark, tmp_path):
    size_col = F.octet_length("row.text")
    (tmp_path / "old").mkdir()
    for file_idx in range(4):
        docs = documents(
            spark, [(10 * file_idx + row_idx, "x" * 10) for row_idx in range(10)]
        )
        pq.write_table(
            docs.toArrow(), tmp_path / "old" / f"{file_idx}.parquet", row_group_size=3
        )
    original = ShardedTable.of_files(
        spark.read.parquet(str(tmp_path / "old")), size_col, most_shards=2
    )
    resharded = reshard(
        spark, original, {0: 100, 1: 170, 2: 130}, size_col, str(tmp_path / "new")
    )

    assert (original.sizes, resharded.sizes) == (
        {0: 200, 1: 200},
        {0: 100, 1: 170, 2: 130},
    )
    reused_files = [
        (file.shard, file.path.rpartition("/")[2])
        for file in resharded.files
        if "/old/" in file.path
    ]
    assert reused_files == [(0, "0.parquet"), (1, "1.parquet"), (2, "2.parquet")]
    moved_df = resharded.read(spark).where("shard = 2").select("slot", "row.doc_id")
    assert collect_sorted_rows(moved_df) == list(
        enumerate([37, 38, 39, *range(20, 30)])
    )
    assert ShardedTable.load(spark, str(tmp_path / "new")) == resharded
    assert (
        reshard(
            spark, resharded, resharded.sizes, size_col, str(tmp_path / "again")
        ).files
        == resharded.files
    )


def test_handles_edge_case_rows_and_names_and_assigns_contiguous_slots(spark, tmp_path):
    docs = documents(
        spark, [*make_edge_case_documents(), *((n, "word " * 2000) for n in range(99))]
    )
    size_col = F.length("row.text")
    docs.write.parquet(str(tmp_path / "old 100%"))
    original = ShardedTable.of_files(
        spark.read.parquet(str(tmp_path / "old 100%")), size_col, most_shards=3
    )
    resharded = reshard(
        spark,
        original,
        equal_capacities(sum(original.sizes.values()), 7),
        size_col,
        str(tmp_path / "new [1]"),
    )

    assert collect_sorted_rows(
        resharded.read(spark).select("row.*")
    ) == collect_sorted_rows(docs)
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(resharded.read(spark), "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
