"""Execute a DataFrame of API requests on the executors, with a shared rate limit and retries."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tritally.functions.bodies import is_json_object
from tritally.session import ship_library
from tritally.sinks.folder import Folder
from tritally.sources.pauses import PauseBoard
from tritally.sources.responses import RANGE_SPLIT_REASON

RESPONSE_SCHEMA = """
    calls int, retried_statuses array<int>, backoff_seconds double, fetched_at timestamp_ntz, elapsed_ms int,
    http_status int, error_text string, trace_id string, body string"""

# HTTP statuses that indicate a transient failure. Connection errors, which have no status, are also retried.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
_TIMEOUT_STATUSES = (408, 504)

# Flags requests that can be split into two smaller requests and resubmitted.
SPLITTABLE_COLUMN = "_can_be_halved"

# Response bodies can be several megabytes, so output batches are capped by size as well as by row count.
_MAX_BATCH_RESPONSES = 1000
_MAX_BATCH_CHARACTERS = 16 * 1024 * 1024
# Requests use far more memory as Python objects than in Arrow, so cap the bytes deserialized at once.
_MAX_DESERIALIZE_BYTES = 256 * 1024


@dataclass(frozen=True)
class Answer:
    """The result of one API call. `trace_id` is the server's ID for the call; `final` prevents further retries.

    `retry_after_seconds` is the backoff requested by the server.
    """

    http_status: int | None
    body: str | None = None
    error_text: str | None = None
    trace_id: str | None = None
    final: bool = False
    retry_after_seconds: float = 0.0

    @property
    def timed_out(self) -> bool:
        """Whether the call timed out, either on the client or at a gateway."""
        return (
            self.http_status in _TIMEOUT_STATUSES
            or self.error_text == TimeoutError.__name__
        )


# Makes one API call for a request row. The second argument is the 1-based attempt number.
Transport = Callable[[Mapping[str, Any], int], Answer]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for calls to remote systems.

    `calls_per_second` is a global limit across all callers, including retries. The backoff doubles with each retry
    unless the server requests a longer delay. That delay applies to the caller that received it or, with a
    `pause_folder` shared by all executors, to every caller of that system. Responses are persisted after about
    `pages_per_task` pages per caller, which bounds how many must be refetched after an executor is lost.
    """

    concurrent_calls: int = 8
    pages_per_task: int = 20_000
    retries: int = 5
    first_wait_seconds: float = 1.0
    calls_per_second: float | None = None
    pause_folder: str | None = None
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time

    def __post_init__(self):
        if self.concurrent_calls < 1 or (
            self.calls_per_second is not None and self.calls_per_second <= 0
        ):
            raise ValueError(
                "The number of concurrent calls and their rate have to be positive."
            )


class Pacer:
    """Throttles one of the concurrent callers.

    Callers share the rate limit without coordination. Time is divided into slots of one call each, assigned
    round-robin, and a caller starts a call only at the beginning of one of its slots. The limit therefore also holds
    across waves and task retries, subject to clock skew between executors.
    """

    def __init__(
        self, policy: CallPolicy, caller: int = 0, board: PauseBoard | None = None
    ):
        self._policy = policy
        self._caller = caller
        self._board = board
        self._last_slot = -1
        self._owed_seconds = 0.0

    def hold(self, seconds: float) -> None:
        """Delay the next call by at least `seconds`, regardless of which request it is for."""
        self._owed_seconds = seconds

    def pause_all(self, system: str | None, seconds: float) -> None:
        """Pause calls to `system` for `seconds` across all callers that share the backoff store."""
        if self._board and seconds:
            self._board.post(system, self._policy.clock() + seconds)

    def wait(self, system: str | None = None) -> None:
        """Block until the next call to `system` is allowed. Another caller may set or extend a backoff meanwhile."""
        policy, slept_until = self._policy, 0.0
        self.settle()
        self._await_slot()
        while self._board and (resume_at := self._board.paused_until(system)) > max(
            now := policy.clock(), slept_until
        ):
            policy.sleep(resume_at - now)
            slept_until = resume_at
            self._await_slot()

    def settle(self) -> None:
        """Sleep for any pending delay set by `hold`. Tasks call this before ending, as the next task cannot see it."""
        if self._owed_seconds:
            self._policy.sleep(self._owed_seconds)
            self._owed_seconds = 0.0

    def _await_slot(self) -> None:
        policy = self._policy
        if policy.calls_per_second:
            now = policy.clock()
            slot = max(math.ceil(now * policy.calls_per_second), self._last_slot + 1)
            self._last_slot = slot + (self._caller - slot) % policy.concurrent_calls
            policy.sleep(max(self._last_slot / policy.calls_per_second - now, 0))


def call_with_retries(
    request: Mapping[str, Any],
    transport: Transport,
    policy: CallPolicy,
    rate_limiter: Pacer | None = None,
) -> dict[str, Any]:
    """Send a request until its response is final or retries are exhausted, and return the `RESPONSE_SCHEMA` fields.

    A request flagged with `SPLITTABLE_COLUMN` is not retried after a timeout; it fails with `RANGE_SPLIT_REASON`.
    """
    rate_limiter = rate_limiter or Pacer(policy)
    retried_statuses = []
    total_backoff_seconds = 0.0
    while True:
        rate_limiter.wait(request.get("source_system"))
        start_time = time.monotonic()
        try:
            response = transport(request, len(retried_statuses) + 1)
        except OSError as error:
            # Record only the exception type, since the message may leak a URL or a header.
            response = Answer(None, error_text=type(error).__name__)
        rate_limiter.pause_all(
            request.get("source_system"), response.retry_after_seconds
        )
        if response.timed_out and request.get(SPLITTABLE_COLUMN):
            response = replace(response, error_text=RANGE_SPLIT_REASON, final=True)
        retryable = (
            response.http_status is None or response.http_status in RETRYABLE_STATUSES
        )
        if response.final or not retryable or len(retried_statuses) >= policy.retries:
            break
        backoff_seconds = max(
            policy.first_wait_seconds * 2 ** len(retried_statuses),
            response.retry_after_seconds,
        )
        rate_limiter.hold(backoff_seconds)
        retried_statuses.append(response.http_status)
        total_backoff_seconds += backoff_seconds
    rate_limiter.hold(response.retry_after_seconds)
    return {
        "calls": len(retried_statuses) + 1,
        "retried_statuses": retried_statuses,
        "backoff_seconds": total_backoff_seconds,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "elapsed_ms": round((time.monotonic() - start_time) * 1000),
        "http_status": response.http_status,
        "error_text": response.error_text,
        "trace_id": response.trace_id,
        "body": response.body,
    }


def _requests_in(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    if batch.num_rows <= 1 or batch.nbytes <= _MAX_DESERIALIZE_BYTES:
        yield from batch.to_pylist()
    else:
        yield from _requests_in(batch.slice(0, batch.num_rows // 2))
        yield from _requests_in(batch.slice(batch.num_rows // 2))


def fetch_responses(
    requests: DataFrame, transport: Transport, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Return each request row with its final response. Failed calls are also returned as rows.

    Runs one task per allowed concurrent call, each with its own copy of `transport`. Columns prefixed with an
    underscore are passed to the transport but dropped from the result. Every action on the result calls the
    remote systems again, so write it once and read it back for downstream use.
    """
    passthrough_fields = [
        column for column in requests.schema if not column.name.startswith("_")
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(RESPONSE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)
    backoff_uri = (
        policy.pause_folder and Folder(requests.sparkSession, policy.pause_folder).uri()
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate_limiter = Pacer(
            policy,
            TaskContext.get().partitionId(),
            PauseBoard(backoff_uri) if backoff_uri else None,
        )
        buffered_rows, buffered_chars = [], 0
        for request in chain.from_iterable(map(_requests_in, batches)):
            request_values = {
                column.name: request[column.name] for column in passthrough_fields
            }
            buffered_rows.append(
                request_values
                | call_with_retries(request, transport, policy, rate_limiter)
            )
            buffered_chars += len(buffered_rows[-1]["body"] or "")
            if (
                len(buffered_rows) == _MAX_BATCH_RESPONSES
                or buffered_chars >= _MAX_BATCH_CHARACTERS
            ):
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_chars = [], 0
        rate_limiter.settle()
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    ship_library(requests.sparkSession)
    return requests.repartition(policy.concurrent_calls).mapInArrow(
        fetch_partition, schema
    )


def call_outcome() -> Column:
    """Classify a response as `ok`, `bad_body`, `halved` (split on timeout), `gave_up` (still retryable) or `refused`."""
    status = F.col("http_status")
    return (
        F.when(
            status == 200, F.when(is_json_object("body"), "ok").otherwise("bad_body")
        )
        .when(F.col("error_text") == RANGE_SPLIT_REASON, "halved")
        .when(status.isNull() | status.isin(*RETRYABLE_STATUSES), "gave_up")
        .otherwise("refused")
    )
