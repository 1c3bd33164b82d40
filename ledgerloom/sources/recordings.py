"""Transports that replay tables of recorded traffic, so jobs can run offline."""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.sources.order_api import OrderApi
from ledgerloom.sources.transport import Response, Request, Send, Transport

_ORDERS_URL = "recorded:orders"
_LOGIN_URL = "recorded:login"


def recorded_api(polls: DataFrame) -> OrderApi:
    """Build an order API that replays the recorded responses for each ``poll_id``."""
    context_columns = ("first_status", "token_renewed", "resend_status", "payload")

    def add_context(requests: DataFrame) -> DataFrame:
        return requests.join(
            _select_without_broadcast(polls, "poll_id", *context_columns),
            "poll_id",
            "left",
        )

    transport = Transport(
        _RecordedPoll, context=context_columns, add_context=add_context
    )
    return OrderApi(_ORDERS_URL, _recorded_login, transport)


def recorded_hosts(responses: DataFrame, orders: DataFrame) -> Transport:
    """Build a transport that replays the recorded response for each document URL and ``cycle_no``.

    The join is salted, so a URL used by a large share of ``orders`` is spread across many tasks.
    """
    join_keys = ("document_url", "cycle_no")
    context_columns = ("http_status", "wait_ms", "content")
    hot_urls = HotKeys.find(orders, "document_url")

    def add_context(requests: DataFrame) -> DataFrame:
        return salted_join(
            requests,
            _select_without_broadcast(responses, *join_keys, *context_columns),
            join_keys,
            hot_urls,
        )

    return Transport(
        _recorded_download, context=context_columns, add_context=add_context
    )


def _select_without_broadcast(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns with a sort-merge join hint.

    Response bodies compress so well that Spark would underestimate their size and broadcast them.
    """
    return df.select(*columns).hint("merge")


@dataclass
class _RecordedPoll:
    """Replays one poll: the first response, the token refresh result and the retry response."""

    first_status: int | None = None
    token_renewed: bool | None = None
    resend_status: int | None = None
    payload: str | None = None
    was_sent: bool = False

    def __call__(self, request: Request) -> Response:
        if request.url == _LOGIN_URL:
            if self.was_sent and not self.token_renewed:
                raise PermissionError("the recorded login failed")
            return Response(200, secrets.token_hex().encode())
        status = self.resend_status if self.was_sent else self.first_status
        self.was_sent = True
        if status is None:
            raise ConnectionError("no reply was recorded")
        return Response(status, (self.payload or "").encode())


def _recorded_login(send: Send) -> str:
    return send(Request("POST", _LOGIN_URL)).body.decode()


def _recorded_download(
    status: int | None, wait_ms: int | None, content: bytes | None
) -> Send:
    def send(request: Request) -> Response:
        if status is None:
            raise ConnectionError("no reply was recorded")
        if wait_ms > request.timeout * 1000:
            raise TimeoutError("the recorded reply came too late")
        return Response(status, content or b"")

    return send
