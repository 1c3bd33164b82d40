"""Test the HTTP transport against a fake socket. All hosts and credentials are dummy values."""

import gzip
import io
import socket
import zlib
from unittest import mock

import pytest

from ledgerloom.sources.documents import fetch_documents
from ledgerloom.sources.order_api import PasswordLogin
from ledgerloom.sources.transport import Response, Request, Transport, send_http
from tests.builders import values


class FakeSocket:
    """Fake socket shared by all connections that records requests and returns queued responses."""

    def __init__(self):
        self.replies = []
        self.connections = []
        self.sent = []

    def connect(self, address, timeout, *_):
        self.connections.append((address, timeout))
        self.sent.append(b"")
        if isinstance(self.replies[0], Exception):
            raise self.replies.pop(0)
        return self

    def sendall(self, data):
        self.sent[-1] += data

    def makefile(self, _mode):
        return io.BytesIO(self.replies.pop(0))

    def setsockopt(self, *_):
        pass

    def close(self):
        pass


def make_http_response(status, body=b"", header="Server: fake"):
    return (
        f"HTTP/1.1 {status} X\r\nContent-Length: {len(body)}\r\n{header}\r\n\r\n".encode()
        + body
    )


@pytest.fixture
def wire(monkeypatch):
    fake_socket = FakeSocket()
    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(socket, "create_connection", fake_socket.connect)
    return fake_socket


def test_percent_encodes_url_and_sets_timeout(wire):
    wire.replies = [make_http_response(200, b"%PDF")]
    assert send_http(
        Request("GET", "HTTP://docs.example:81/я b%20c?v=1#p")
    ) == Response(200, b"%PDF")
    assert wire.connections == [(("docs.example", 81), 30)]
    assert wire.sent[0].startswith(b"GET /%D1%8F%20b%20c?v=1 HTTP/1.1")


def test_error_status_returns_response(wire):
    wire.replies = [make_http_response(404, b"gone")]
    assert send_http(Request("GET", "http://docs.example")) == Response(404, b"gone")


def test_cross_host_redirect_strips_auth_header(wire):
    wire.replies = [
        make_http_response(302, header="Location: http://other.example/b"),
        make_http_response(200, b"ok"),
    ]
    request = Request(
        "GET", "http://docs.example/a", {"Authorization": "Bearer made-up"}
    )
    assert send_http(request) == Response(200, b"ok")
    assert [b"made-up" in raw_request for raw_request in wire.sent] == [True, False]


@pytest.mark.parametrize(
    "target", ["file:///etc/passwd", "ftp://docs.example/a", "/loop"]
)
def test_non_http_or_looping_redirect_raises_os_error(wire, target):
    wire.replies = [make_http_response(302, header=f"Location: {target}")] * 31
    with pytest.raises(OSError):
        send_http(Request("GET", "http://docs.example/loop"))


@pytest.mark.parametrize(
    "status, start", [(307, b"POST /b"), (308, b"POST /b"), (303, b"GET /b")]
)
def test_same_host_redirect_preserves_auth_header(wire, status, start):
    wire.replies = [
        make_http_response(status, header="Location: /b"),
        make_http_response(200, b"ok"),
    ]
    request = Request(
        "POST", "http://api.example/a", {"Authorization": "Bearer made-up"}, b"{}"
    )
    assert send_http(request) == Response(200, b"ok")
    assert wire.sent[1].startswith(start) and b"Bearer made-up" in wire.sent[1]
    assert wire.sent[1].endswith(b"{}") == start.startswith(b"POST")


def test_rejects_cross_host_redirect_with_body(wire):
    wire.replies = [
        make_http_response(307, header="Location: http://other.example/login")
    ]
    with pytest.raises(ConnectionError, match="another site"):
        send_http(Request("POST", "http://api.example/login", body=b"made-up"))


def test_follows_thirty_redirects(wire):
    wire.replies = [
        *[make_http_response(301, header="Location: /next")] * 30,
        make_http_response(302, b"no location"),
    ]
    assert send_http(Request("GET", "http://docs.example")) == Response(
        302, b"no location"
    )


@pytest.mark.parametrize(
    "encoding, encode",
    [("GZip", gzip.compress), ("deflate", zlib.compress), ("identity", bytes)],
)
def test_decodes_response_body(wire, encoding, encode):
    wire.replies = [
        make_http_response(200, encode(b"%PDF"), f"Content-Encoding: {encoding}")
    ]
    assert send_http(Request("GET", "http://docs.example")) == Response(200, b"%PDF")


def test_truncated_gzip_body_raises_connection_error(wire):
    wire.replies = [
        make_http_response(200, gzip.compress(b"%PDF")[:-5], "Content-Encoding: gzip")
    ]
    with pytest.raises(ConnectionError, match="not valid gzip"):
        send_http(Request("GET", "http://docs.example"))


def test_sends_url_credentials_as_basic_auth(wire):
    wire.replies = [make_http_response(200)]
    send_http(Request("GET", "http://kim:made%2Fup@docs.example/a"))
    assert wire.connections == [(("docs.example", 80), 30)]
    assert b"Authorization: Basic a2ltOm1hZGUvdXA=" in wire.sent[0]


def test_rejects_file_urls():
    with pytest.raises(OSError):
        send_http(Request("GET", f"file://{__file__}"))


def test_connection_timeout_raises_timeout_error(wire):
    wire.replies = [TimeoutError()]
    with pytest.raises(TimeoutError):
        send_http(Request("GET", "http://docs.example"))


def test_send_http_works_on_executors_after_use_on_driver(spark, wire):
    raw_response = make_http_response(200, b"%PDF")
    wire.replies = [raw_response]
    send_http(Request("GET", "http://docs.example"))

    def send_in_task(request):
        connection = mock.Mock(makefile=lambda _: io.BytesIO(raw_response))
        with mock.patch("socket.create_connection", return_value=connection):
            return send_http(request)

    orders_df = spark.range(3).selectExpr(
        "concat('http://docs.example/', id) AS document_url"
    )
    documents_df = fetch_documents(orders_df, Transport.using(send_in_task))
    assert values(documents_df, "outcome", "content") == [("ok", b"%PDF")] * 3


def test_repr_omits_secrets():
    request = Request(
        "POST", "http://api.example", {"Authorization": "made-up"}, b"made-up"
    )
    assert "made-up" not in repr(
        [request, PasswordLogin("http://api.example", "kim", "made-up")]
    )
