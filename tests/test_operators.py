"""Test the general-purpose operators against brute-force references."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.builders import create_dataframe, session_settings
from tests.compare import sort_rows, collect_sorted_rows
from tritally.operators.components import find_component_roots
from tritally.operators.near_names import find_fuzzy_matches
from tritally.operators.numbering import number_rows
from tritally.operators.relations import join_null_safe, upsert_rows, split_by_keys
from tritally.operators.versions import build_version_history
from tritally.schemas import FACT_KEY

# AQE would otherwise coalesce tiny inputs into one partition, leaving partition boundaries untested.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions(spark):
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    with session_settings(spark, NO_COALESCE_CONF):
        numbered = number_rows(
            create_dataframe(spark, "key bigint", [(key,) for key in keys]),
            ["key"],
            "n",
            after=2**40,
        )
    assert collect_sorted_rows(numbered.rows) == list(
        enumerate(sorted(keys), start=2**40 + 1)
    )
    assert numbered.last == 2**40 + 500


def test_numbering_empty_input_does_not_advance_sequence(spark):
    numbered = number_rows(
        create_dataframe(spark, "key bigint", []), ["key"], "n", after=7
    )
    assert (collect_sorted_rows(numbered.rows), numbered.last) == ([], 7)


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_dataframe(
        spark, "key string, a int", [(None, 1), ("", 2), ("x", 3)]
    )
    right_df = create_dataframe(spark, "key string, b int", [(None, 4), ("", 5)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 4),
        ("", 2, 5),
        ("x", 3, None),
    ]


def test_split_by_keys_treats_matches_and_hash_collisions_as_affected(spark):
    schema = "a string, b string, n int"
    # The hash skips nulls, so the first two keys collide.
    stored_df = create_dataframe(
        spark,
        schema,
        [(None, "x", 1), ("x", None, 2), (None, None, 3), ("y", "y", 9), ("z", "", 4)],
    )
    incoming_df = create_dataframe(
        spark,
        schema,
        [(None, "x", 5), ("y", "y", 6), ("new", None, 7), ("new", None, 8)],
    )
    unaffected_df, affected_df = split_by_keys(stored_df, incoming_df, ["a", "b"])
    assert (
        collect_sorted_rows(unaffected_df, "n"),
        collect_sorted_rows(affected_df, "n"),
    ) == ([(3,), (4,)], [(1,), (2,), (9,)])


def test_upsert_updates_inserts_and_deletes_by_id(spark):
    stored_df, updates_df, deletes_df = (
        create_dataframe(spark, "id int, text string", rows)
        for rows in (
            [(1, "kept"), (2, "old"), (3, "gone")],
            [(2, "new"), (4, "added")],
            [(3, None)],
        )
    )
    assert collect_sorted_rows(
        upsert_rows(stored_df, updates_df, "id", deletes_df)
    ) == [(1, "kept"), (2, "new"), (4, "added")]


def test_splitting_hot_keys_preserves_version_history(spark):
    rng = random.Random(2)
    histories = {
        "restless": [rng.choice(["1", "2", None]) for _ in range(400)],
        "constant": ["5"] * 300,
        None: [None] * 150 + ["1"] + [None] * 150,
        "quiet": ["1", "1", "2", "1"],
    }
    rows, expected = [], []
    for unit, values in histories.items():
        timestamps = [
            None,
            None,
            *(datetime(2025, 1, 1) - timedelta(hours=n) for n in range(2, len(values))),
            None,
        ]
        rows += [
            {
                "org_unit": unit,
                "value_text": value,
                "fetched_at": timestamps[n],
                "copies": 1,
            }
            | {
                "is_arrival": n >= 2,
                "sequence_no": n // 7 if n >= 2 else 900 + n,
                "entry_no": n % 7,
            }
            for n, value in enumerate(values)
        ]
        start = 0
        for version_no, (value, run) in enumerate(groupby(values), start=1):
            end = start + len(list(run))
            expected.append(
                (
                    unit,
                    version_no,
                    value,
                    end - start,
                    timestamps[start],
                    timestamps[end],
                    end == len(values),
                )
            )
            start = end
    rng.shuffle(rows)
    schema = "".join(f"{name} string, " for name in (*FACT_KEY, "value_text"))
    schema += "fetched_at timestamp_ntz, is_arrival boolean, sequence_no bigint, entry_no int, copies int"
    deliveries_df = create_dataframe(spark, schema, rows)
    columns = (
        "org_unit",
        "version_no",
        "value_text",
        "deliveries",
        "known_from",
        "known_until",
        "is_current",
    )
    with session_settings(spark, NO_COALESCE_CONF):
        split_df = build_version_history(deliveries_df, hot_key_deliveries=10)
        unsplit_df = build_version_history(deliveries_df)
        assert split_df.dtypes == unsplit_df.dtypes
        assert (
            collect_sorted_rows(split_df, *columns)
            == collect_sorted_rows(unsplit_df, *columns)
            == sort_rows(expected)
        )


def reference_component_roots(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    components: list[set[int]] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    return sorted(
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(400), 400)
    star_edges = [(1200, node) for node in range(1000, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*zip(chain, chain[1:]), *star_edges, *random_edges, *random_edges[:5]]
    assert collect_sorted_rows(
        find_component_roots(create_dataframe(spark, "a int, b int", edges))
    ) == reference_component_roots(edges)


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target, start=1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("crowd", [1, 1000])
def test_fuzzy_matches_are_exactly_the_pairs_within_edit_distance_two(spark, crowd):
    rng = random.Random(4)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "c"])
                + text[position + rng.randrange(2) :]
            )
        return text

    targets = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 34), *range(1, 14), 80]
    ]
    targets += [f"outreachhubmobileteam{rng.randrange(3000):05}" for _ in range(20)]
    probes = [apply_random_edits(target) for target in targets * 6]
    expected = {
        (probe, target, distance)
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= 2
        and (distance := edit_distance(probe, target)) <= 2
    }
    input_dfs = [
        create_dataframe(spark, "text string", [(text,) for text in texts])
        for texts in (probes, targets)
    ]
    assert collect_sorted_rows(find_fuzzy_matches(*input_dfs, crowd=crowd)) == sorted(
        expected
    )
