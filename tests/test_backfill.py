"""Tests for date range bisection, shared rate limiting and throttling, using fake APIs and a fake clock."""

from __future__ import annotations

import io
import json
import random
import time
from dataclasses import replace
from datetime import date
from email.utils import formatdate
from itertools import pairwise
from urllib.error import HTTPError

import pytest

from tests.builders import entry, create_dataframe
from tests.compare import collect_sorted_rows
from tritally.plans.requests import (
    period_bounds,
    build_data_value_requests,
    bisect_date_ranges,
)
from tritally.sources.fetch import (
    Answer,
    CallPolicy,
    Pacer,
    call_with_retries,
    fetch_responses,
)
from tritally.sources.pauses import PauseBoard
from tritally.sources.transport import Endpoint, HttpTransport


class FakeClock:
    """Clock that advances only when `sleep` is called."""

    def __init__(self, now: float = 1000.0):
        self.now = now

    def __call__(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def policy(self, **settings) -> CallPolicy:
        return CallPolicy(sleep=self.sleep, clock=self, **settings)


def respond_up_to_two_months(request, call_no):
    months = range(request["start_date"].month, request["end_date"].month + 1)
    assert (
        f"startDate={request['start_date']}&endDate={request['end_date']}&"
        in request["request_path"]
    )
    if len(months) > 2:
        return (
            Answer(504) if len(months) > 4 else Answer(None, error_text="TimeoutError")
        )
    return Answer(
        200,
        json.dumps(
            {
                "dataValues": [
                    entry(str(month), period=f"2024{month:02}") for month in months
                ]
            }
        ),
    )


def time_out_on_july(request, call_no):
    return (
        Answer(504)
        if request["end_date"].month == 7
        else respond_up_to_two_months(request, call_no)
    )


def test_bisection_splits_on_quarter_boundaries_for_quarterly_source(spark):
    schema = "source_system string, subject string, area_unit string, start_date date, end_date date"
    ranges_df = create_dataframe(
        spark,
        schema,
        [("DATIM", "facility", "north", date(2023, 11, 5), date(2024, 4, 1))],
    )
    bisected_df = bisect_date_ranges(build_data_value_requests(ranges_df)).withColumns(
        period_bounds()
    )
    assert collect_sorted_rows(
        bisected_df, "start_date", "end_date", "first_period", "last_period"
    ) == [
        (date(2023, 11, 5), date(2024, 3, 31), "2023Q4", "2024Q1"),
        (date(2024, 4, 1), date(2024, 4, 1), "2024Q2", "2024Q2"),
    ]


def test_rate_limit_is_enforced_across_tasks(spark):
    clock = FakeClock()

    def respond_with_start_time(request, call_no):
        start_time = clock()
        clock.sleep(random.Random(request["id"]).choice([0, 0.01, 1.3]))
        return Answer(200, str(start_time))

    responses_df = fetch_responses(
        spark.range(120),
        respond_with_start_time,
        clock.policy(concurrent_calls=4, calls_per_second=5),
    )
    start_times = sorted(
        float(body) for (body,) in collect_sorted_rows(responses_df, "body")
    )
    assert min(
        later - earlier for earlier, later in pairwise(start_times)
    ) == pytest.approx(1 / 5)
    assert start_times[-1] - start_times[0] < 2 * 120 / 5


def test_retry_after_delays_retries_and_next_request():
    clock, start_times = FakeClock(0), []
    policy = clock.policy(retries=2)
    responses = [
        Answer(status, retry_after_seconds=seconds)
        for status, seconds in [(429, 30), (503, 1), (429, 7)]
    ]

    def throttled_transport(request, call_no):
        start_times.append(clock())
        return responses.pop(0) if responses else Answer(200)

    rate_limiter = Pacer(policy)
    first_result, _ = (
        call_with_retries({}, throttled_transport, policy, rate_limiter)
        for _ in range(2)
    )
    assert (
        start_times,
        first_result["retried_statuses"],
        first_result["backoff_seconds"],
    ) == ([0, 30, 32, 39], [429, 503], 32)
    with pytest.raises(ValueError, match="positive"):
        replace(policy, calls_per_second=0)


def test_backoff_is_shared_across_tasks_and_scoped_to_source_system(spark, tmp_path):
    clock = FakeClock(1000)
    policy = clock.policy(
        concurrent_calls=4, retries=0, pause_folder=str(tmp_path / "shared pauses")
    )

    def collect_start_times(
        source_system: str, num_requests: int, retry_after: float = 0
    ) -> set[float]:
        def transport(request, call_no):
            return Answer(
                429 if retry_after else 200,
                str(clock()),
                retry_after_seconds=retry_after,
            )

        requests_df = spark.range(num_requests, numPartitions=1).selectExpr(
            f"'{source_system}' AS source_system"
        )
        return {
            float(body)
            for (body,) in collect_sorted_rows(
                fetch_responses(requests_df, transport, policy), "body"
            )
        }

    # Each task gets its own copy of the clock, so all tasks start at the same time.
    assert collect_start_times("KHIS", 1, retry_after=30) == {1000}
    assert collect_start_times("KHIS", 12) == {1030} and collect_start_times(
        "DATIM", 12
    ) == {1000}


def test_active_backoff_can_be_extended_but_not_shortened(tmp_path):
    clock = FakeClock(0)
    backoff_store = PauseBoard(tmp_path.as_uri())

    def sleep_with_concurrent_backoff(seconds: float) -> None:
        backoff_store.post("KHIS", 50)
        backoff_store.post("KHIS", 40)
        clock.sleep(seconds)

    backoff_store.post("KHIS", 30)
    Pacer(
        CallPolicy(sleep=sleep_with_concurrent_backoff, clock=clock),
        board=backoff_store,
    ).wait("KHIS")
    assert clock() == 50


def test_new_backoff_delays_caller_already_waiting_for_rate_limit_slot(tmp_path):
    clock = FakeClock(0)
    backoff_store = PauseBoard(tmp_path.as_uri())

    def sleep_with_concurrent_backoff(seconds: float) -> None:
        backoff_store.post("KHIS", 30)
        clock.sleep(seconds)

    policy = CallPolicy(
        concurrent_calls=8,
        calls_per_second=1,
        sleep=sleep_with_concurrent_backoff,
        clock=clock,
    )
    Pacer(policy, caller=5, board=backoff_store).wait("KHIS")
    assert clock() == 37


def test_task_honors_final_retry_after_before_finishing(spark, tmp_path):
    def record_sleep(seconds: float) -> None:
        (tmp_path / str(seconds)).touch()

    policy = CallPolicy(retries=0, sleep=record_sleep)
    fetch_responses(
        spark.range(1),
        lambda request, call_no: Answer(429, retry_after_seconds=45),
        policy,
    ).collect()
    assert [path.name for path in tmp_path.iterdir()] == ["45"]


def test_retry_after_is_parsed_as_seconds_or_http_date():
    # The host and credentials are fake; no connection is made.
    endpoints = {
        "KHIS": Endpoint(
            "https://feed.invalid", lambda: ("made-up-name", "made-up-secret")
        )
    }
    in_one_minute = formatdate(time.time() + 60, usegmt=True)
    for header, expected_seconds in {
        " 120": 120,
        in_one_minute: 60,
        formatdate(0, usegmt=True): 0,
        "soon": 0,
        "-5": 0,
    }.items():

        def raise_too_many_requests(request, timeout):
            raise HTTPError(
                request.full_url, 429, "busy", {"Retry-After": header}, io.BytesIO()
            )

        response = HttpTransport(endpoints, raise_too_many_requests)(
            {"source_system": "KHIS", "feed": "x", "request_path": "/"}, 1
        )
        assert response.retry_after_seconds == pytest.approx(expected_seconds, abs=5)


def test_auth_timeout_propagates_retry_after_without_triggering_bisection():
    # The hosts and credentials are fake; no connection is made.
    endpoint = Endpoint(
        "https://feed.invalid",
        lambda: ("made-up-id", "made-up-secret"),
        token_url="https://id.invalid",
    )

    def raise_gateway_timeout(request, timeout):
        raise HTTPError(
            request.full_url, 504, "busy", {"Retry-After": "20"}, io.BytesIO()
        )

    response = HttpTransport({"KHIS": endpoint}, raise_gateway_timeout)(
        {"source_system": "KHIS", "feed": "", "request_path": ""}, 1
    )
    assert (response.timed_out, response.http_status, response.retry_after_seconds) == (
        False,
        503,
        20,
    )
