"""HTTP transport for `fetch_responses`, with Basic or OAuth client credentials authentication.

Secrets are resolved on the executor only when needed. They never appear in a query plan, serialized task,
column or message, and they are not forwarded on redirects.
"""

from __future__ import annotations

import base64
import json
import os
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

from tritally.sources.fetch import RETRYABLE_STATUSES, Answer

# Returns either (username, password) or (client ID, client secret).
Credentials = Callable[[], tuple[str, str]]

_URL_SAFE_CHARS = "/?&=;:,%"
_TOKEN_EXPIRY_MARGIN_SECONDS = 30
_UNAUTHORIZED = 401
_UNAVAILABLE = 503


@dataclass(frozen=True)
class EnvironmentCredentials:
    """Credentials read from two caller-specified environment variables on the executors."""

    name_variable: str
    secret_variable: str

    def __call__(self) -> tuple[str, str]:
        return os.environ[self.name_variable], os.environ[self.secret_variable]


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for a remote API. Uses a bearer token if `token_url` is set, otherwise Basic auth."""

    base_url: str
    credentials: Credentials = field(repr=False)
    token_url: str | None = None
    scope: str | None = None
    timeout_seconds: float = 1800


class HttpTransport:
    """Sends a request row's `request_path` to the endpoint of its `source_system`.

    An endpoint keyed by `"<system>/<feed>"` takes precedence for that feed. Tokens are cached until they expire
    or are rejected.
    """

    def __init__(
        self, endpoints: Mapping[str, Endpoint], open_url: Callable[..., Any] = urlopen
    ):
        self._endpoints = dict(endpoints)
        self._open_url = open_url
        self._tokens: dict[str, tuple[str, float]] = {}

    def __call__(self, request: Mapping[str, Any], call_no: int) -> Answer:
        system = request["source_system"]
        endpoint_key = next(
            (
                key
                for key in (f"{system}/{request['feed']}", system)
                if key in self._endpoints
            ),
            None,
        )
        if endpoint_key is None:
            return Answer(None, error_text=f"no endpoint for {system}", final=True)
        endpoint = self._endpoints[endpoint_key]
        url = endpoint.base_url.rstrip("/") + quote(
            request["request_path"], safe=_URL_SAFE_CHARS
        )
        if endpoint.token_url is None:
            return self._send(endpoint, url, _build_basic_auth_header(endpoint))

        token, expires_at = self._tokens.get(endpoint_key, (None, 0.0))
        if token and time.monotonic() < expires_at:
            response = self._send(endpoint, url, f"Bearer {token}")
            if response.http_status != _UNAUTHORIZED:
                return response
        return self._sign_in(endpoint_key) or self._send(
            endpoint, url, f"Bearer {self._tokens[endpoint_key][0]}"
        )

    def _sign_in(self, endpoint_key: str) -> Answer | None:
        """Fetch and cache a new token. On failure, return an error response that omits the auth server's message."""
        endpoint = self._endpoints[endpoint_key]
        form_data = {
            "grant_type": "client_credentials",
            **({"scope": endpoint.scope} if endpoint.scope else {}),
        }
        response = self._send(
            endpoint,
            endpoint.token_url,
            _build_basic_auth_header(endpoint),
            urlencode(form_data).encode(),
        )
        if response.http_status is None or response.http_status in RETRYABLE_STATUSES:
            # Report an authentication timeout as 503: it does not mean the data request is too large.
            status = _UNAVAILABLE if response.timed_out else response.http_status
            return Answer(
                status,
                error_text="sign-in unavailable",
                retry_after_seconds=response.retry_after_seconds,
            )
        try:
            token_data = (
                json.loads(response.body) if response.http_status == 200 else {}
            )
            ttl_seconds = (
                float(token_data.get("expires_in") or "inf")
                - _TOKEN_EXPIRY_MARGIN_SECONDS
            )
            self._tokens[endpoint_key] = (
                token_data["access_token"],
                time.monotonic() + ttl_seconds,
            )
        except (AttributeError, KeyError, TypeError, ValueError):
            return Answer(_UNAUTHORIZED, error_text="sign-in refused")
        return None

    def _send(
        self,
        endpoint: Endpoint,
        url: str,
        authorization: str,
        form_data: bytes | None = None,
    ) -> Answer:
        request = Request(url, data=form_data, headers={"Accept": "application/json"})
        request.add_unredirected_header("Authorization", authorization)
        try:
            try:
                response = self._open_url(request, timeout=endpoint.timeout_seconds)
            except HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode("utf-8-sig", errors="replace")
                retry_after = _parse_retry_after(
                    response.headers.get("Retry-After", "")
                )
                return Answer(
                    response.status,
                    body,
                    trace_id=response.headers.get("X-Request-Id"),
                    retry_after_seconds=retry_after,
                )
        except (HTTPException, OSError) as error:
            return Answer(None, error_text=type(error).__name__)


def _parse_retry_after(header: str) -> float:
    """Parse `Retry-After` (seconds or a date) into a delay in seconds; 0 if missing, invalid or in the past."""
    if header.strip().isdecimal():
        return float(header)
    retry_at = parsedate_tz(header)
    return max(mktime_tz(retry_at) - time.time(), 0.0) if retry_at else 0.0


def _build_basic_auth_header(endpoint: Endpoint) -> str:
    return (
        "Basic " + base64.b64encode(":".join(endpoint.credentials()).encode()).decode()
    )
