"""Poll the order API from the executors."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, try_validate_utf8, when

from ledgerloom.functions.outcomes import is_success, format_http_error
from ledgerloom.operators.parsing import (
    DOCUMENT_COLUMN,
    REPARSED_COLUMN,
    array_length,
    is_json,
    with_parsed_json,
)
from ledgerloom.schemas import BINARY, BOOLEAN, INT, STRING, build_schema
from ledgerloom.sources.calls import call_per_row, repartition_by_hash
from ledgerloom.sources.causes import describe_error
from ledgerloom.sources.transport import HTTP, Response, Request, Send, Transport

JSON_HEADERS = {"Content-Type": "application/json;charset=UTF-8"}

# Fetches a new bearer token, using the given sender if needed. Returns None or raises on failure.
TokenSource = Callable[[Send], str | None]

_POLL_RESULT_SCHEMA = build_schema(
    sends=INT, login_failed=BOOLEAN, final_status=INT, reply=BINARY, error=STRING
)

# Matches an escaped backslash (left unchanged) or a sequence of escaped non-ASCII characters.
_ESCAPES = re.compile(rb"\\\\|(?:\\u(?!00[0-7])[0-9a-fA-F]{4})+")


@dataclass(frozen=True)
class PasswordLogin:
    """A token source that logs in to the API with a username and password."""

    url: str
    user: str
    password: str = field(repr=False)

    def __call__(self, send: Send) -> str | None:
        # The credential and token field names are defined by the API.
        credentials = {"user_login": self.user, "user_password": self.password}
        response = send(
            Request("POST", self.url, JSON_HEADERS, json.dumps(credentials).encode())
        )
        if response.status >= HTTPStatus.BAD_REQUEST:
            raise PermissionError(
                f"the login was answered with HTTP status {response.status}"
            )
        return json.loads(response.body).get("access_token")


@dataclass
class OrderApi:
    """API connection settings. ``connections`` limits concurrent requests (default: one per core).

    All tasks start with the same token, which is cached in memory across batches of polls, so a
    new login is needed only when the token has expired.
    """

    url: str
    token_source: TokenSource
    transport: Transport = HTTP
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int | None = None
    _token: str | None = field(default=None, init=False, repr=False)

    def token(self) -> str | None:
        """Return the cached token, logging in if there is none. Returns None if the login fails."""
        # On failure, each poll retries the login and records the error if it fails again.
        with suppress(Exception):
            self._token = self._token or self.token_source(self.transport.connect())
        return self._token

    def forget_token(self) -> None:
        """Invalidate the cached token after the API has rejected it."""
        self._token = None


def send_polls(polls: DataFrame, api: OrderApi) -> DataFrame:
    """Send the ``body`` of each row, identified by ``poll_id``, and classify the response.

    Adds ``sends``, ``final_status``, ``outcome``, ``received`` (the record count) and ``payload``.
    The outcome is ``login_failed``, ``no_reply``, ``http_error``, ``not_json`` or ``answered``.
    Only answered polls have a payload; all others have an ``error`` describing the failure.
    Tokens and passwords are never written to a column.
    """
    url = api.url
    headers = {**JSON_HEADERS, **api.headers}
    token_source = api.token_source
    connect = api.transport.connect
    token = api.token()
    input_columns = ["body", *api.transport.context]
    responses = call_per_row(
        repartition_by_hash(
            api.transport.add_context(polls), ["poll_id"], api.connections
        ),
        lambda: _Client(url, headers, token_source, connect, token).poll,
        input_columns,
        _POLL_RESULT_SCHEMA,
        drop=input_columns,
    )
    has_success_status = is_success(col("final_status"))
    payload = when(has_success_status, try_validate_utf8(col("reply").cast(STRING)))
    parsed = with_parsed_json(responses.withColumn("payload", payload), "payload")
    outcome = (
        when(col("login_failed"), "login_failed")
        .when(isnull("final_status"), "no_reply")
        .when(~has_success_status, "http_error")
        .when(~is_json(), "not_json")
        .otherwise("answered")
    )
    response_error = when(
        ~has_success_status, format_http_error(col("final_status"))
    ).when(~is_json(), "the reply is not one JSON value in UTF-8")
    result_columns = {
        "outcome": outcome,
        "error": coalesce("error", response_error),
        "received": array_length(),
        "payload": when(is_json(), col("payload")),
    }
    return parsed.withColumns(result_columns).drop(
        "login_failed", "reply", DOCUMENT_COLUMN, REPARSED_COLUMN
    )


@dataclass
class _Client:
    """A per-task API client that reuses its token across polls."""

    url: str
    headers: Mapping[str, str] = field(repr=False)
    token_source: TokenSource
    connect: Callable[..., Send]
    token: str | None = field(repr=False)

    def poll(self, body: str, *context: object) -> tuple:
        """POST ``body``, retrying once with a new token on HTTP 401."""
        send = self.connect(*context)
        attempts, status = 0, None
        while attempts < 2:
            try:
                self.token = self.token or self._log_in(send)
                headers = {**self.headers, "Authorization": f"Bearer {self.token}"}
                attempts, status = attempts + 1, None
                response = send(Request("POST", self.url, headers, body.encode()))
            except Exception as error:
                password = getattr(self.token_source, "password", None)
                error_message = describe_error(
                    error, self.token, password, *self.headers.values()
                )
                return attempts, not self.token, status, None, error_message
            if response.status != HTTPStatus.UNAUTHORIZED:
                return (
                    attempts,
                    False,
                    response.status,
                    _unescape_non_ascii(response),
                    None,
                )
            self.token, status = None, response.status
        return attempts, False, status, None, None

    def _log_in(self, send: Send) -> str:
        if token := self.token_source(send):
            return token
        raise PermissionError("the login gave no token")


def _unescape_non_ascii(response: Response) -> bytes:
    """Return the body with non-ASCII escapes converted to UTF-8, preserving its JSON value."""

    def unescape(match: re.Match[bytes]) -> bytes:
        if match[0] == rb"\\":
            return match[0]
        return json.loads(b'"%s"' % match[0]).encode(errors="backslashreplace")

    return _ESCAPES.sub(unescape, response.body)
