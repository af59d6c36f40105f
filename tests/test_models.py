"""Test deterministic models against brute-force references and the rest on held-out data."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    NO_BROADCAST_CONF,
    make_fact,
    create_dataframe,
    session_settings,
    create_tables,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.conftest import get_test_data_dir
from tests.hostile import generate_fuzz_rows
from tritally.models import (
    forecast,
    imputation,
    raking,
    risk,
    sampling,
    segments,
    sources,
    suspicion,
)
from tritally.specs import load_sql_spec

SERIES_SCHEMA = "site_code string, month int, total bigint"
JANUARY = 2024 * 12


@pytest.fixture(scope="module")
def hostile_data(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_fuzz_rows(seed=3)
    )


def select(
    columns: str, spec_name: str, data_dir: str, clauses: str = ""
) -> pd.DataFrame:
    return run_sql(
        f"SELECT {columns} FROM ({load_sql_spec(spec_name)}) {clauses}", data_dir
    ).to_pandas()


def get_warehouse_series(indicator: str, data_dir: str) -> dict[str, dict[str, int]]:
    clauses = f"WHERE name = '{indicator}' AND site_code IS NOT NULL AND reported IS NOT NULL GROUP BY ALL"
    totals = select(
        "site_code, period_code, sum(reported)::BIGINT AS total",
        "monthly_warehouse_facts",
        data_dir,
        clauses,
    )
    return {
        site: dict(zip(rows.period_code, rows.total))
        for site, rows in totals.groupby("site_code")
    }


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_raking_matches_cell_level_reference(spark, hostile_data, settings):
    site_keys = ["fiscal_quarter", "site_code"]
    combo_keys = ["fiscal_quarter", "combo_name"]
    clauses = "WHERE source_system = 'DATIM' AND indicator = 'TX_CURR' AND combo_name IS NOT NULL GROUP BY ALL"
    seeds = select(
        "fiscal_quarter, site_code, combo_name, sum(value) AS seed",
        "quarterly_facts",
        hostile_data,
        clauses,
    )
    targets = select(
        "*",
        "quarterly_concordance",
        hostile_data,
        "WHERE indicator = 'TX_CURR' AND khis > 0",
    )
    cells = seeds[seeds.seed > 0].merge(targets, on=site_keys)
    quarter_targets = cells.fiscal_quarter.map(
        cells.drop_duplicates(site_keys).groupby("fiscal_quarter").khis.sum()
    )
    shares = cells.groupby(combo_keys).seed.transform("sum") / cells.groupby(
        "fiscal_quarter"
    ).seed.transform("sum")
    cells["fitted"] = cells.seed
    for _ in range(20):
        cells["fitted"] *= (
            shares * quarter_targets / cells.groupby(combo_keys).fitted.transform("sum")
        )
        cells["fitted"] *= cells.khis / cells.groupby(site_keys).fitted.transform("sum")

    with session_settings(spark, settings):
        result_df = raking.age_sex_raking(spark, hostile_data)
        assert_rows_equal(
            collect_sorted_rows(result_df), cells[result_df.columns].values.tolist()
        )
    assert len(cells) > 20


def test_consensus_matches_iterative_reweighting_reference(spark, hostile_data):
    totals = select(
        "*",
        "quarterly_concordance",
        hostile_data,
        "WHERE khis > 0 AND datim > 0 AND ndw > 0",
    )
    expected = []
    for indicator, rows in totals.groupby("indicator"):
        log_totals, weights = np.log(
            rows[["khis", "datim", "ndw"]].to_numpy()
        ), np.ones(3)
        for _ in range(10):
            errors = 1e-6 + (
                (log_totals - (log_totals @ weights / weights.sum())[:, None]) ** 2
            ).mean(axis=0)
            weights = np.log(errors.sum() / errors)
        weights /= weights.sum()
        estimates = zip(
            rows.site_code, rows.fiscal_quarter, np.exp(log_totals @ weights)
        )
        expected += [(indicator, *estimate, *weights) for estimate in estimates]
    assert_rows_equal(
        collect_sorted_rows(sources.consensus_site_estimates(spark, hostile_data)),
        expected,
    )
    assert len(expected) > 10


def test_identical_sources_get_equal_weights(spark):
    schema = "indicator string, site_code string, fiscal_quarter string, khis double, datim double, ndw double"
    result_df = sources.estimate_consensus(
        create_dataframe(spark, schema, [("TX_CURR", "1", "2024Q1", 8, 8, 8)])
    )
    assert_rows_equal(
        collect_sorted_rows(result_df),
        [("TX_CURR", "1", "2024Q1", 8.0, 1 / 3, 1 / 3, 1 / 3)],
    )


def test_forecast_outperforms_last_value_baseline(spark, large_data):
    expected = []
    for site, series in get_warehouse_series("HTSTST", large_data).items():
        train_periods = [period for period in series if period <= "202406"]
        if len(train_periods) >= 6:
            expected += [
                (site, p, series.get(p), series[max(train_periods)])
                for p in ("202407", "202408", "202409")
            ]
    results = collect_sorted_rows(forecast.testing_volume_forecast(spark, large_data))
    assert_rows_equal([row[:4] for row in results], expected)
    assert all(0 <= row[4] < math.inf for row in results)
    actual, baseline, predicted = np.array(
        [row[2:] for row in results if row[2] is not None]
    ).T
    assert (
        len(actual) >= 2000
        and abs(predicted - actual).sum() <= 0.9 * abs(baseline - actual).sum()
    )


def test_forecast_ignores_future_data_and_handles_edge_cases(spark):
    levels = {"steady": 40, "silent": 0, "negative": -5}
    history = [
        (site, JANUARY + month, level)
        for site, level in levels.items()
        for month in range(6)
    ]
    history += [("ancient", month, 9) for month in range(6)] + [
        ("new", JANUARY + month, 9) for month in range(1, 9)
    ]
    for future_total in (0, 10**6):
        result_df = forecast.forecast_sites(
            create_dataframe(
                spark, SERIES_SCHEMA, [*history, ("steady", JANUARY + 6, future_total)]
            ),
            "202406",
            1,
        )
        assert dict(collect_sorted_rows(result_df, "site_code", "forecast")) == {
            "ancient": 9,
            "negative": 0,
            "silent": 0,
            "steady": 40,
        }


def test_imputation_recovers_held_out_month(spark, large_data):
    expected = []
    for site, series in get_warehouse_series("TXCURR", large_data).items():
        observed = sorted(set(series) - {"202403"})
        all_periods = (
            pd.period_range(observed[0], observed[-1], freq="M").strftime("%Y%m")
            if observed
            else []
        )
        expected += [
            (site, period, series.get(period))
            for period in all_periods
            if period not in observed
        ]
    results = collect_sorted_rows(
        imputation.missing_report_imputation(spark, large_data)
    )
    assert_rows_equal([row[:3] for row in results], expected)
    errors = [
        abs(estimate - actual) / actual
        for _, _, actual, estimate in results
        if (actual or 0) > 0
    ]
    assert len(errors) >= 500 and np.median(errors) <= 0.04


def test_imputation_ignores_outlier_and_is_non_negative(spark):
    rows_with_outlier = [
        ("doubled", month, total)
        for month, total in ((1, 100), (2, 100), (3, 200), (5, 100), (6, 100))
    ]
    series_df = create_dataframe(
        spark,
        SERIES_SCHEMA,
        [
            *rows_with_outlier,
            ("negative", 1, -4),
            ("negative", 4, -4),
            ("single", 3, 7),
        ],
    )
    expected = [("doubled", 4, 100.0), ("negative", 2, 0.0), ("negative", 3, 0.0)]
    assert_rows_equal(
        collect_sorted_rows(imputation.impute_missing_months(series_df)), expected
    )


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_risk_model_predicts_discordance_in_held_out_months(spark, name):
    if not os.path.isdir(data_dir := get_test_data_dir(name)):
        pytest.skip("the tables with nulls and repeats are not beside the others")
    result_df = risk.discordance_risk_model(spark, data_dir)
    clauses = "WHERE indicator = 'TX_CURR' AND period_code > '202406' AND discordant IS NOT NULL"
    expected = select(
        "site_code, period_code, discordant", "monthly_concordance", data_dir, clauses
    )
    assert_rows_equal(
        collect_sorted_rows(result_df, *expected.columns), expected.values.tolist()
    )

    scored_rows = collect_sorted_rows(result_df, "discordant", "risk")
    pos_scores, neg_scores = (
        np.array([score for label, score in scored_rows if label is target])
        for target in (True, False)
    )
    assert (
        np.mean(
            (pos_scores[:, None] > neg_scores)
            + 0.5 * (pos_scores[:, None] == neg_scores)
        )
        >= 0.8
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    if name == "sf0.01":
        assert collect_sorted_rows(
            risk.discordance_risk_model(spark, data_dir)
        ) == collect_sorted_rows(result_df)


def test_risk_features_use_all_prior_months_and_exclude_current_month(spark):
    schema = "site_code string, month int, khis double, ndw double, discordant boolean, period_code string"

    def build_features(third_month_count: float) -> list:
        counts = {0: 100, 1: 80, 2: third_month_count, 16: 100}
        monthly_df = create_dataframe(
            spark,
            schema,
            [("1", n, 100, ndw, ndw < 90, f"{n:02}") for n, ndw in counts.items()],
        )
        return [
            row.features
            for row in risk.build_risk_examples(monthly_df)
            .orderBy("period_code")
            .collect()
        ]

    concordant = build_features(100)
    discordant = build_features(10)
    assert concordant[:3] == discordant[:3] and concordant[3] != discordant[3]


def test_segmentation_converges_to_compact_clusters(spark, sample_data):
    features = """site_code, avg((khis IS NULL)::INT), avg((ndw IS NULL)::INT),
        coalesce(avg(least(abs(ndw - khis) / greatest(abs(khis), 1), 1)) FILTER (khis + ndw IS NOT NULL), 0)"""
    expected = select(
        features,
        "monthly_concordance",
        sample_data,
        "WHERE indicator = 'TX_CURR' GROUP BY ALL",
    )
    results = collect_sorted_rows(segments.site_quality_segments(spark, sample_data))
    assert_rows_equal([row[:4] for row in results], expected.values.tolist())

    points = np.array([row[1:4] for row in results])
    labels = np.array([row[4] for row in results])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.15 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert centroids.sum(axis=1).argmin() == 0


def test_identical_sites_form_one_segment(spark):
    schema = "site_code string, khis double, ndw double, discordant boolean"
    result_df = segments.segment_sites(
        create_dataframe(spark, schema, [(site, 5, None, None) for site in "abc"])
    )
    assert collect_sorted_rows(result_df) == [(site, 0, 1, 0, 0) for site in "abc"]


def test_stratified_sample_meets_quotas_and_is_deterministic_per_seed(spark):
    site_totals = (
        [(100, 110, 90)] * 101
        + [(100, 111, 100), (-100, -100, -80)] * 40
        + [(100, 0, 100)]
    )
    rows = [(f"{i:03}", *totals) for i, totals in enumerate(site_totals)]
    schema = "site_code string, khis double, datim double, ndw double"

    def draw_sample(rows: list[tuple], seed: int, num_partitions: int) -> list[tuple]:
        sample_df = sampling.sample_sites(
            create_dataframe(spark, schema, rows).repartition(num_partitions), seed
        )
        return [row[:-1] for row in collect_sorted_rows(sample_df) if row[-1]]

    samples = [draw_sample(rows, seed, num_partitions=1) for seed in range(4)]
    assert draw_sample(rows[::-1], seed=0, num_partitions=7) == samples[0] != samples[1]
    for sample in samples:
        assert Counter(row[1:] for row in sample) == Counter(
            {
                ("agreeing", 101, 11, 101 / 11): 11,
                ("discordant", 80, 20, 4.0): 20,
                ("missing", 1, 1, 1.0): 1,
            }
        )
    agreeing_codes = [
        int(row[0]) for sample in samples for row in sample if row[1] == "agreeing"
    ]
    assert 35 < np.mean(agreeing_codes) < 65


def test_injected_anomalies_score_highest(spark):
    """Simulate forty facilities, five of which each submit one fabricated report for June."""
    rng = random.Random(6)
    baseline_counts = [3, 8, 14, 21, 33, 47, 58, 72, 96, 131]
    reports = {}
    for unit in map(str, range(40)):
        for month in range(1, 7):
            started_at = datetime(
                2024, month + 1, rng.randrange(2, 12), rng.randrange(8, 17)
            )
            reports[unit, month] = (
                [round(level * rng.uniform(0.85, 1.15)) for level in baseline_counts],
                started_at,
                20,
            )
    _, on_time, _ = reports["0", 6]
    reports["0", 6] = ([50] * 10, on_time, 20)
    reports["1", 6] = (reports["1", 5][0], on_time, 1)
    reports["2", 6] = (reports["2", 6][0], datetime(2024, 6, 3, 2), 20)
    reports["3", 6] = ([count * 11 for count in reports["3", 6][0]], on_time, 20)
    reports["4", 6] = (
        [f"{count} pax" for count in reports["4", 6][0]],
        datetime(2024, 12, 2, 10),
        20,
    )

    facts = [
        make_fact(
            len(baseline_counts) * report_idx + element_idx,
            str(count),
            org_unit=unit,
            data_element=str(element_idx),
        )
        | {
            "period_code": f"20240{month}",
            "created": started_at + timedelta(seconds=seconds_per_entry * element_idx),
        }
        for report_idx, (
            (unit, month),
            (counts, started_at, seconds_per_entry),
        ) in enumerate(reports.items())
        for element_idx, count in enumerate(counts)
    ]
    edge_cases = [
        make_fact(
            -1,
            "1e999",
            source_system="DATIM",
            period_code="2024Q2",
            attribute_combo=None,
        ),
        make_fact(-2, period_code="", source_system="DATIM"),
        make_fact(-3, period_code=None, source_system="DATIM"),
        # These two have identical values, but their quarters are not consecutive.
        *(
            make_fact(
                -3 - quarter, period_code=f"2024Q{quarter}", source_system="DATIM"
            )
            for quarter in (1, 3)
        ),
    ]
    warehouse_defaults = {
        "period_code": "202406",
        "indicator_name": "TXCURR",
        "reported": sum(baseline_counts),
    }
    tables = create_tables(
        spark,
        data_values=facts + edge_cases,
        data_elements=[
            (str(element_idx), "KHIS", f"On therapy HV03-0{28 + element_idx}")
            for element_idx in range(10)
        ],
        org_units=[
            (str(unit), "KHIS", None, None, f"site{unit}") for unit in range(40)
        ],
        ndw_facts=[
            warehouse_defaults | {"ndw_id": unit, "site_code": f"site{unit}"}
            for unit in range(40)
        ],
    )
    scored_rows = suspicion.score_reports(tables).orderBy(F.desc("score")).collect()

    assert len(scored_rows) == len(reports) + len(edge_cases) and all(
        0 <= row.score < math.inf for row in scored_rows
    )
    assert {row.period_code for row in scored_rows if row.invalid_period} == {"", None}
    assert not any(row.copied for row in scored_rows if row.source_system == "DATIM")
    expected_signals = {
        "0": ("round_numbers", "uniform_values"),
        "1": ("copied", "rushed"),
        "2": ("entered_early", "entered_at_night"),
        "3": ("volume_jump", "uncorroborated"),
        "4": ("unreadable_values", "entered_late"),
    }
    assert {(row.org_unit, row.period_code) for row in scored_rows[:5]} == {
        (unit, "202406") for unit in expected_signals
    }
    for row in scored_rows[:5]:
        assert row.main_sign in expected_signals[row.org_unit]
        for signal in expected_signals[row.org_unit]:
            # Systems are compared by quarter, so "uncorroborated" flags all three of the site's months.
            num_flagged = 3 if signal == "uncorroborated" else 1
            assert row[signal] == pytest.approx(math.log(len(reports) / num_flagged))
