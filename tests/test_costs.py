"""Tests that jobs do not shuffle or buffer pass-through rows. Data is synthetic and uses digests to resist compression."""

from __future__ import annotations

import gc
import json
from hashlib import sha512

import pytest

from tests.builders import (
    NO_BROADCAST_CONF,
    make_analytics_fact,
    make_analytics_response,
    entry,
    make_facility_row,
    make_fact,
    create_dataframe,
    session_settings,
    make_value_set_response,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.costs import measured
from tritally.audits.constraints import stored_constraint_audit
from tritally.jobs.fetch import fetch_feeds
from tritally.jobs.landings import scheduled_landing_loads
from tritally.jobs.masters import master_incremental_refresh
from tritally.jobs.row_counts import load_violation_counts
from tritally.operators import relations
from tritally.plans.requests import REQUEST_COLUMNS
from tritally.session import default_setting
from tritally.sources.fetch import Answer, CallPolicy, fetch_responses
from tritally.sources.responses import PAGE_KEY
from tritally.specs import load_sql_spec

NUM_FACTS = 4000
NUM_ANALYTICS_FACTS = 100_000
DIGEST_BYTES = 128
HALF_TOTAL_VALUE_BYTES = NUM_FACTS * DIGEST_BYTES // 2


def digest(number: int) -> str:
    return sha512(str(number).encode()).hexdigest()


@pytest.fixture(scope="module")
def few_changes(tmp_path_factory) -> str:
    """Write many facts with one duplicate key, and a response with one update, one unchanged value and one insert."""
    existing_facts = [
        make_fact(i, digest(i), org_unit=f"unit{i}") for i in range(NUM_FACTS)
    ]
    incoming_entries = (
        entry("7", orgUnit="unit1"),
        entry(digest(2), orgUnit="unit2"),
        entry("3"),
    )
    return write_tables(
        tmp_path_factory.mktemp("few_changes"),
        data_values=[*existing_facts, make_fact(NUM_FACTS, "5", org_unit="unit0")],
        api_responses=[make_value_set_response(1, *incoming_entries)],
        data_elements=[("positives", "KHIS", "Found HV01-17")],
        org_units=[
            (unit, "KHIS", "Clinic", None, "10001")
            for unit in ("unit0", "unit1", "hill")
        ],
    )


def test_master_refresh_shuffles_only_changed_facts(spark, few_changes, tmp_path):
    with measured(spark, tmp_path) as metrics:
        changes_df = master_incremental_refresh(spark, few_changes)
    assert_matches_sql(
        changes_df, load_sql_spec("master_incremental_refresh"), few_changes
    )
    assert metrics.shuffled < HALF_TOTAL_VALUE_BYTES


def test_saturated_key_filter_does_not_change_refresh_result(
    spark, few_changes, monkeypatch
):
    monkeypatch.setattr(relations, "_FILTER_WORDS", 1)
    changes_df = master_incremental_refresh(spark, few_changes)
    assert_matches_sql(
        changes_df, load_sql_spec("master_incremental_refresh"), few_changes
    )


def test_key_filter_has_low_false_positive_rate_with_many_duplicates(
    spark, monkeypatch
):
    # Scale the filter down to match its fill ratio at 15 million duplicate keys.
    monkeypatch.setattr(relations, "_FILTER_WORDS", 128)
    num_keys, num_duplicates = 30_000, 1830
    df = spark.range(num_keys + num_duplicates).selectExpr(f"id % {num_keys} AS unit")
    unique_df, candidates_df = relations.split_duplicate_candidates(df, ["unit"])
    assert collect_sorted_rows(unique_df.union(candidates_df)) == collect_sorted_rows(
        df
    )
    assert unique_df.where(f"unit < {num_duplicates}").isEmpty()
    assert candidates_df.where(f"unit >= {num_duplicates}").count() < num_keys / 100


def test_default_setting_is_reentrant_and_preserves_explicit_config(spark):
    config_key = "spark.tritally.example"
    with default_setting(spark, config_key, "lent"):
        with default_setting(spark, config_key, "lent"):
            pass
        assert spark.conf.get(config_key) == "lent"
    assert spark.conf.get(config_key, None) is None
    with session_settings(spark, {config_key: "own"}):
        with default_setting(spark, config_key, "lent"):
            assert spark.conf.get(config_key) == "own"
        assert spark.conf.get(config_key) == "own"


def test_landing_load_shuffles_only_facts_with_multiple_deliveries(
    spark, few_changes, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        log_df = scheduled_landing_loads(spark, few_changes)
    assert_matches_sql(log_df, load_sql_spec("scheduled_landing_loads"), few_changes)
    assert metrics.shuffled < HALF_TOTAL_VALUE_BYTES


def test_fetch_task_buffers_few_large_requests(spark):
    def count_buffered_requests(request, call_no) -> Answer:
        objects = gc.get_objects() if request["id"] % 50 == 49 else ()
        num_buffered = sum(type(obj) is dict and "_attached" in obj for obj in objects)
        return Answer(200, str(sum(request["_attached"])), trace_id=str(num_buffered))

    requests_df = spark.range(200).selectExpr(
        "id", "array_repeat(id, 10000) AS _attached"
    )
    responses = collect_sorted_rows(
        fetch_responses(requests_df, count_buffered_requests, CallPolicy(1)),
        "id",
        "body",
        "trace_id",
    )
    assert {request_id: int(body) for request_id, body, _ in responses} == {
        request_id: request_id * 10_000 for request_id in range(200)
    }
    assert (
        len(responses) == 200
        and 0 < max(int(num_buffered) for *_, num_buffered in responses) < 10
    )


def test_constraint_audit_buffers_only_candidate_duplicate_keys(spark, tmp_path):
    num_keys = 40_000
    key_columns = ("data_element", "org_unit", "category_combo", "attribute_combo")
    facts = [
        make_fact(i, **dict.fromkeys(key_columns, digest(i % num_keys)))
        for i in range(num_keys + 3)
    ]
    input_dir = write_tables(tmp_path / "tables", data_values=facts)
    with measured(spark, tmp_path) as metrics:
        assert collect_sorted_rows(stored_constraint_audit(spark, input_dir)) == [
            ("data_values", "repeated_key", 3, num_keys + 2)
        ]
    assert metrics.task_memory < num_keys * len(key_columns) * DIGEST_BYTES / 2


@pytest.fixture(scope="module")
def many_analytics_facts(tmp_path_factory) -> str:
    """Write three months of analytics facts in one file, and a response with a single value."""
    existing_facts = (
        make_analytics_fact(n, "a", f"20240{n % 3 + 1}", facility_name=digest(n))
        for n in range(NUM_ANALYTICS_FACTS)
    )
    return write_tables(
        tmp_path_factory.mktemp("many_analytics_facts"),
        analytics_facts=existing_facts,
        api_responses=[
            make_analytics_response(1, "a", "202406", make_facility_row("hill", "7"))
        ],
        element_catalog=[(1, "a")],
    )


def test_violation_counts_do_not_buffer_existing_facts(
    spark, many_analytics_facts, tmp_path
):
    with measured(spark, tmp_path) as metrics:
        assert collect_sorted_rows(
            load_violation_counts(spark, many_analytics_facts)
        ) == [("analytics", "accepted", 1)]
    assert metrics.task_memory < NUM_ANALYTICS_FACTS * DIGEST_BYTES


def test_pagination_does_not_reshuffle_completed_requests(spark, store, tmp_path):
    def paginate_first_request(request, call_no) -> Answer:
        is_full_page = request["request_id"] == 0 and request["page_no"] < 3
        return Answer(
            200, json.dumps({"extract": [{"page": request["page_no"]}] * is_full_page})
        )

    first_page = {
        "feed": "extract",
        "subject": "TXNEW",
        "period_code": "202406",
        "page_no": 1,
        "page_size": 1,
    }
    payloads = [
        "".join(digest(40 * request_id + part) for part in range(40))
        for request_id in range(100)
    ]
    rows = [
        first_page | {"request_id": request_id, "body": payload}
        for request_id, payload in enumerate(payloads)
    ]
    requests_df = create_dataframe(spark, "api_responses", rows).selectExpr(
        "*", "'/' AS request_path", "body AS _attached"
    )
    with session_settings(spark, NO_BROADCAST_CONF), measured(
        spark, tmp_path
    ) as metrics:
        responses_df = fetch_feeds(
            requests_df.select("request_id", *REQUEST_COLUMNS, "_attached"),
            store,
            paginate_first_request,
        )
    assert sorted(collect_sorted_rows(responses_df, *PAGE_KEY)) == sorted(
        [(0, 2), (0, 3), *((request_id, 1) for request_id in range(100))]
    )
    assert metrics.shuffled < 3 * sum(map(len, payloads))
