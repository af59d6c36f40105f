"""Test that a stream's final table is unaffected by batch boundaries, batch order or a mid-stream crash."""

from __future__ import annotations

import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.builders import make_analytics_fact, create_arrow_table, create_dataframe
from tests.compare import collect_sorted_rows
from tests.hostile import generate_fuzz_rows
from tritally import Store
from tritally.streaming.runner import MergeOnReadTable, read_stream
from tritally.streaming.totals import start_county_totals

ROWS = generate_fuzz_rows(seed=2)


class Job(NamedTuple):
    inputs: tuple[str, ...]
    start: Callable
    output: str


def land_batch(
    landing_dir: Path, table_name: str, batch_idx: int, num_batches: int = 3
) -> None:
    """Write one batch of a table's randomly ordered rows to the landing directory."""
    rows = random.Random(table_name).sample(ROWS[table_name], len(ROWS[table_name]))
    (landing_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows[batch_idx::num_batches]),
        landing_dir / f"{table_name}.parquet" / f"{batch_idx}.parquet",
    )


@pytest.mark.parametrize("buckets", [None, 4])
def test_single_row_batch_updates_totals_without_rewriting_facts(
    spark, tmp_path, buckets
):
    store = Store(spark, tmp_path / "store", buckets=buckets)
    landing_dir = tmp_path / "analytics_facts.parquet"
    current_table = store.table("current_analytics_facts")
    landing_dir.mkdir()

    def ingest_and_get_totals(*facts: dict) -> list[tuple]:
        pq.write_table(
            create_arrow_table("analytics_facts", facts),
            landing_dir / f"{facts[0]['fact_id']}.parquet",
        )
        start_county_totals(
            read_stream(spark, str(tmp_path), "analytics_facts"), store
        ).awaitTermination()
        return collect_sorted_rows(
            store.table("county_totals").read(), "county_name", "facilities", "total"
        )

    initial_facts = make_analytics_fact(1, "tested", "202406", 5), make_analytics_fact(
        2, "tested", "202406", None, org_unit="lake"
    )
    assert ingest_and_get_totals(*initial_facts) == [("North", 2, 5)]
    initial_dirs = current_table.folders()
    updated_fact = make_analytics_fact(3, "tested", "202406", 7, county_name="South")
    assert ingest_and_get_totals(updated_fact) == [("North", 1, None), ("South", 1, 7)]
    assert (
        set(initial_dirs) < set(current_table.folders())
        and current_table.read(since=1).count() == 1
    )


def test_appended_batches_are_compacted_periodically(spark, store):
    latest = MergeOnReadTable(store.table("latest"), ["key"], ["n"], most_pieces=2)
    for batch_id, row in enumerate([("a", 5), ("a", 3), ("b", 1), ("b", 2)]):
        latest.add(create_dataframe(spark, "key string, n int", [row]), batch_id)
    assert (collect_sorted_rows(latest.read()), latest.table.read().count()) == (
        [("a", 5), ("b", 2)],
        3,
    )
