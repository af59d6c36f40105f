"""Test that the approximate profiles stay within their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_fact, write_tables
from tests.compare import collect_sorted_rows
from tritally import Tables
from tritally.audits import sketches


@pytest.fixture(scope="module")
def facts() -> list[dict]:
    """Generate far more org units than the sketches hold, with a hot key and frequencies on both sides of the thresholds."""
    rng = random.Random(5)
    frequencies = {
        "hub": 1 / 3,
        "": 0.02,
        "just heavy": 0.0103,
        "just light": 0.0048,
        None: 0.02,
    }
    units = [
        unit
        for unit, frequency in frequencies.items()
        for _ in range(round(60_000 * frequency))
    ]
    units += [f"unit{rng.randrange(25_000)}" for _ in range(60_000 - len(units))]
    rng.shuffle(units)
    rows = [
        make_fact(data_id, str(round(rng.paretovariate(1.2), 3)), org_unit=unit)
        | {
            "period_code": rng.choice(["202405", "202406"]),
            "stored_by": rng.choice(["clerk", None]),
        }
        for data_id, unit in enumerate(units)
    ]
    edge_cases = [
        make_fact(-1, "7 pax", data_element="rare", org_unit=""),
        make_fact(-2, None, data_element="rare", period_code=None),
    ]
    return rows + edge_cases + [make_fact(-3, data_element=None)]


@pytest.fixture(scope="module")
def data_dir(spark, facts, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("sketches"), data_values=facts)


def test_reporting_unit_sketches_merge_across_loads(spark, facts, data_dir, store):
    expected = defaultdict(list)
    for row in facts:
        if None not in (row["data_element"], row["period_code"], row["org_unit"]):
            for period in (row["period_code"], None):
                expected[row["data_element"], period].append(row["org_unit"])

    facts_df = Tables(spark, data_dir)["data_values"]
    for batch_df in (
        facts_df.where("data_id < 20000"),
        facts_df.where("data_id >= 20000"),
    ):
        sketches.append_reporting_unit_sketches(batch_df, store)
    merged_df = sketches.estimate_reporting_units(store)
    results = {(row.data_element, row.period_code): row for row in merged_df.collect()}
    assert results.keys() == expected.keys() and results["rare", None].units == 1
    for key, units in expected.items():
        assert results[key].fact_rows == len(units)
        assert results[key].units == pytest.approx(len(set(units)), rel=0.05)

    sketches.append_reporting_unit_sketches(facts_df, store)
    columns = ("data_element", "period_code", "units")
    assert collect_sorted_rows(
        sketches.estimate_reporting_units(store), *columns
    ) == collect_sorted_rows(merged_df, *columns)
    assert collect_sorted_rows(
        sketches.approx_reporting_units(spark, data_dir), *columns
    ) == collect_sorted_rows(merged_df, *columns)


def test_approx_quantiles_are_input_values_within_rank_error(spark, facts, data_dir):
    values = sorted(
        float(row["value_text"]) for row in facts if row["data_element"] == "positives"
    )
    results = {
        row.data_element: row
        for row in sketches.approx_value_quantiles(spark, data_dir).collect()
    }
    assert results.pop("rare")[2:] == (1, 7, 7, 7, 7, 7)
    (row,) = results.values()
    assert (row.value_count, row.least_value, row.greatest_value) == (
        len(values),
        values[0],
        values[-1],
    )
    for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        min_rank = math.floor((quantile - 0.005) * len(values))
        max_rank = math.ceil((quantile + 0.005) * len(values))
        assert estimate in values[min_rank - 1 : max_rank]


def test_finds_heavy_hitters_and_excludes_infrequent_reporters(spark, facts, data_dir):
    results = sketches.approx_heavy_reporters(spark, data_dir).collect()
    assert sorted(row.reporter for row in results) == ["", "clerk", "hub", "just heavy"]
    for row in results:
        counts = Counter(
            fact[row.field_name]
            for fact in facts
            if fact.get(row.field_name) is not None
        )
        assert row.rows_counted == counts.total()
        assert abs(row.estimated_rows - counts[row.reporter]) <= 0.005 * counts.total()
