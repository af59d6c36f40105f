"""Tests for retries, authentication, pagination and landing responses. No sockets are opened; hosts and secrets are fake."""

from __future__ import annotations

import base64
import io
import json
import uuid
from dataclasses import replace
from http.client import IncompleteRead
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from tests.builders import create_dataframe
from tests.compare import collect_sorted_rows
from tritally.jobs.fetch import fetch_and_land_responses
from tritally.sources.fetch import Answer, CallPolicy, call_with_retries
from tritally.sources.transport import Endpoint, EnvironmentCredentials, HttpTransport

NO_WAIT_POLICY = CallPolicy(concurrent_calls=2, sleep=lambda seconds: None)
REQUEST = {
    "source_system": "NDW",
    "feed": "extract",
    "request_path": "/api/x?name=a b;c",
}
BASIC_AUTH_HEADER = "Basic " + base64.b64encode(b"made-up-name:made-up-secret").decode()


@pytest.mark.parametrize(
    ("statuses", "last_status", "waits"),
    [
        ([200], 200, []),
        ([401, 200], 401, []),
        ([429, None, 200], 200, [1, 2]),
        ([500, 502, 503, 504, 500, 503, 200], 503, [1, 2, 4, 8, 16]),
    ],
)
def test_only_transient_failures_are_retried(statuses, last_status, waits):
    sleep_durations = []
    result = call_with_retries(
        {},
        lambda _, call_no: Answer(statuses[call_no - 1]),
        CallPolicy(sleep=sleep_durations.append),
    )
    assert (result["http_status"], result["calls"], sleep_durations) == (
        last_status,
        len(waits) + 1,
        waits,
    )
    assert result["backoff_seconds"] == sum(waits)


def test_connection_error_is_recorded_without_exception_message():
    def raise_connection_reset(request, call_no):
        raise ConnectionResetError("while sending made-up-secret")

    result = call_with_retries({}, raise_connection_reset, NO_WAIT_POLICY)
    assert (result["calls"], result["http_status"], result["error_text"]) == (
        6,
        None,
        "ConnectionResetError",
    )


class FakeUrlopen:
    """Test double for `urlopen` that replays scripted responses in order and records requests."""

    def __init__(self, *replies):
        self.replies, self.sent = list(replies), []

    def __call__(self, request, timeout):
        self.sent.append(request)
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        status, payload = reply
        body = io.BytesIO(json.dumps(payload).encode())
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", {}, body)
        return addinfourl(body, {"X-Request-Id": "trace"}, request.full_url, status)


@pytest.fixture
def endpoint(monkeypatch) -> Endpoint:
    monkeypatch.setenv("TEST_FEED_NAME", "made-up-name")
    monkeypatch.setenv("TEST_FEED_SECRET", "made-up-secret")
    return Endpoint(
        "https://feed.invalid/",
        EnvironmentCredentials("TEST_FEED_NAME", "TEST_FEED_SECRET"),
    )


@pytest.fixture
def token_endpoint(endpoint) -> Endpoint:
    return replace(endpoint, token_url="https://sign-in.invalid/token", scope="read")


def test_basic_auth_header_is_not_forwarded_on_redirect(endpoint):
    fake_urlopen = FakeUrlopen((200, {}))
    endpoints = {
        "NDW": replace(endpoint, base_url="https://other.invalid"),
        "NDW/extract": endpoint,
    }
    assert HttpTransport(endpoints, fake_urlopen)(REQUEST, 1) == Answer(
        200, "{}", trace_id="trace"
    )
    (request,) = fake_urlopen.sent
    assert request.full_url == "https://feed.invalid/api/x?name=a%20b;c"
    assert (
        request.unredirected_hdrs == {"Authorization": BASIC_AUTH_HEADER}
        and "Authorization" not in request.headers
    )


def test_access_token_is_reused_until_rejected(token_endpoint):
    token_responses = [
        (200, {"access_token": token, "expires_in": 3600}) for token in ("one", "two")
    ]
    fake_urlopen = FakeUrlopen(
        token_responses[0],
        (200, {}),
        (200, {}),
        (401, {}),
        token_responses[1],
        (200, {}),
    )
    transport = HttpTransport({"NDW": token_endpoint}, fake_urlopen)
    assert [transport(REQUEST, 1).http_status for _ in range(3)] == [200, 200, 200]
    headers = [request.get_header("Authorization") for request in fake_urlopen.sent]
    assert headers == [
        BASIC_AUTH_HEADER,
        "Bearer one",
        "Bearer one",
        "Bearer one",
        BASIC_AUTH_HEADER,
        "Bearer two",
    ]
    assert fake_urlopen.sent[0].data == b"grant_type=client_credentials&scope=read"


@pytest.mark.parametrize(
    ("reply", "answer"),
    [
        (
            (400, {"error": "made-up-secret is wrong"}),
            Answer(401, error_text="sign-in refused"),
        ),
        ((200, ["no token"]), Answer(401, error_text="sign-in refused")),
        ((503, {}), Answer(503, error_text="sign-in unavailable")),
        (URLError("no route"), Answer(None, error_text="sign-in unavailable")),
    ],
)
def test_auth_failure_does_not_leak_error_details(token_endpoint, reply, answer):
    assert (
        HttpTransport({"NDW": token_endpoint}, FakeUrlopen(reply))(REQUEST, 1) == answer
    )


def test_transport_errors_are_returned_as_responses(endpoint):
    transport = HttpTransport(
        {"NDW": endpoint}, FakeUrlopen(IncompleteRead(b"{"), (409, {"busy": True}))
    )
    assert transport(REQUEST, 1) == Answer(None, error_text="IncompleteRead")
    assert transport(REQUEST, 2) == Answer(409, '{"busy": true}')
    assert transport(REQUEST | {"source_system": "KHIS"}, 1).final


def test_each_page_is_fetched_once_with_bounded_concurrency(spark, store, tmp_path):
    def recording_transport(request, call_no):
        Path(tmp_path, f"call-{uuid.uuid4().hex}").write_text(
            str(TaskContext.get().partitionId())
        )
        return Answer(200, request["_reply"])

    pages_df = create_dataframe(
        spark,
        "request_id bigint, page_no int, _reply string",
        [(n, 1, f"é{n}") for n in range(20)],
    )
    responses_df = fetch_and_land_responses(
        pages_df,
        store.table("answers"),
        recording_transport,
        replace(NO_WAIT_POLICY, pages_per_task=5),
    )
    assert store.table("answers").version() == 2
    for _ in range(2):
        assert collect_sorted_rows(responses_df, "response_id", "body") == [
            (n + 1, f"é{n}") for n in range(20)
        ]
    assert "_reply" not in responses_df.columns
    partition_ids = [file.read_text() for file in tmp_path.glob("call-*")]
    assert len(partition_ids) == 20 and set(partition_ids) == {"0", "1"}


def respond_with_paged_extracts(request, call_no):
    total = {"TXCURR": 5, "TXNEW": 2, "HTSTST": 1}[request["subject"]]
    assert f"pageNumber={request['page_no']}&" in request["request_path"]
    page_values = range(total)[(request["page_no"] - 1) * request["page_size"] :][
        : request["page_size"]
    ]
    return Answer(
        200,
        json.dumps({"extract": [{"indicator_value": value} for value in page_values]}),
    )


def fail_on_second_page(request, call_no):
    return (
        Answer(503)
        if request["page_no"] == 2
        else respond_with_paged_extracts(request, call_no)
    )


def respond_with_same_entries(request, call_no):
    return Answer(
        200,
        json.dumps(
            {"page": request["page_no"], "extract": [{"indicator_value": 1}] * 2}
        ),
    )
