"""Fake remote services. All hosts, users, passwords and tokens are dummy values.

The handlers are nested functions so that they are pickled by value for the executors. They log
requests to a file because executors share no memory with the test process.
"""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from ledgerloom.sources.order_api import OrderApi, PasswordLogin
from ledgerloom.sources.transport import Response, Transport

TOKEN_PREFIX = "made-up-token-"
PASSWORD = "made-up-password"


def document_hosts(responses: dict[str, object], trace: Path) -> Transport:
    """Build a transport mapping URLs to a body, status or exception. Other URLs fail to connect."""

    def send(request):
        with trace.open("a") as file:
            file.write(f"{request.method} {request.url} {request.timeout}\n")
        outcome = responses.get(request.url, ConnectionError())
        if isinstance(outcome, Exception):
            raise outcome
        return (
            Response(outcome, b"<html>")
            if isinstance(outcome, int)
            else Response(200, outcome)
        )

    return Transport.using(send)


def order_api(responses: dict[str, list], trace: Path, logins: int = 99) -> OrderApi:
    """Build an API that replays each request body's ``(status, payload)`` responses, per task."""
    request_bodies = []

    def send(request):
        body = request.body.decode()
        request_bodies.append(body)
        if request.url.endswith("/login"):
            is_valid_login = json.loads(body) == {
                "user_login": "kim",
                "user_password": PASSWORD,
            }
            if not is_valid_login or request_bodies.count(body) > logins:
                return Response(403, b"")
            token = TOKEN_PREFIX + uuid.uuid4().hex
            return Response(200, json.dumps({"access_token": token}).encode())
        with trace.open("a") as file:
            file.write(f"{body}|{request.headers['Authorization']}\n")
        return Response(*responses[body][request_bodies.count(body) - 1])

    login = PasswordLogin("https://api.example/login", "kim", PASSWORD)
    return OrderApi(
        "https://api.example/orders", login, Transport.using(send), connections=1
    )


def read_trace(trace: Path) -> list[str]:
    return trace.read_text().splitlines() if trace.exists() else []
