"""The HTTP transport that executors use to call the order API and download receipts."""

from __future__ import annotations

import base64
import gzip
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from http.client import HTTPResponse
from typing import NamedTuple

from pyspark.sql import DataFrame

TIMEOUT_SECONDS = 30
MAX_REDIRECTS = 30

# Redirect status codes, and the subset that preserves the request method and body.
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_METHOD_PRESERVING_REDIRECTS = (307, 308)

_DECODERS = {"gzip": gzip.decompress, "deflate": zlib.decompress}

# Characters left unchanged when percent-encoding a URL.
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]~"


@dataclass(frozen=True)
class Request:
    """An HTTP request. Headers and body may contain secrets and are excluded from its ``repr``."""

    method: str
    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: bytes | None = field(default=None, repr=False)
    timeout: float = TIMEOUT_SECONDS


class Response(NamedTuple):
    """An HTTP response with any status code."""

    status: int
    body: bytes


# Sends a request. Raises TimeoutError on timeout; any other exception means there was no response.
Send = Callable[[Request], Response]


@dataclass(frozen=True)
class Transport:
    """A pluggable transport for sending the requests described by a DataFrame's rows.

    ``add_context`` adds the ``context`` columns to each row. ``connect`` takes their values and
    returns the row's send function; for the initial login it is called with no arguments. Recorded
    traffic is passed in the context columns, so it is joined to the rows and never collected to the
    driver. Each task runs up to ``threads`` concurrent downloads.
    """

    connect: Callable[..., Send]
    threads: int = 1
    context: tuple[str, ...] = ()
    add_context: Callable[[DataFrame], DataFrame] = lambda requests: requests

    @classmethod
    def using(cls, send: Send, threads: int = 1) -> Transport:
        """Create a transport that sends every request with ``send``, which must be picklable."""
        return cls(lambda: send, threads)


class _HttpSender:
    """Sends requests over the network. Supports only HTTP and HTTPS.

    Follows redirects, uses credentials in the URL for Basic auth, and decompresses response bodies.
    A redirect that can't be followed or a body that can't be decoded is treated as no response.
    """

    def __call__(self, request: Request) -> Response:
        for _ in range(MAX_REDIRECTS + 1):
            request = _prepare_request(request)
            with self._open(request) as response:
                status, headers = response.status, response.headers
                if status not in _REDIRECT_STATUSES or not headers["Location"]:
                    return Response(
                        status,
                        _decode_body(response.read(), headers["Content-Encoding"]),
                    )
            request = _build_redirect_request(request, status, headers["Location"])
        raise ConnectionError(f"more than {MAX_REDIRECTS} redirects")

    def _open(self, request: Request) -> HTTPResponse:
        urllib_request = urllib.request.Request(
            request.url, request.body, dict(request.headers), method=request.method
        )
        try:
            return self._opener.open(urllib_request, timeout=request.timeout)
        except urllib.error.URLError as error:
            # Unwrap the cause to distinguish timeouts, DNS failures and certificate errors.
            raise (
                error.reason if isinstance(error.reason, OSError) else error
            ) from None

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        """An opener without file or FTP support, cached because it loads all CA certificates."""
        opener = urllib.request.OpenerDirector()
        for handler in (
            urllib.request.ProxyHandler,
            urllib.request.UnknownHandler,
            urllib.request.HTTPHandler,
            urllib.request.HTTPSHandler,
        ):
            opener.add_handler(handler())
        return opener

    def __reduce__(self) -> tuple[type, tuple]:
        """Pickle without the opener, which isn't serializable. Each task creates its own."""
        return type(self), ()


send_http: Send = _HttpSender()

# Downloads are I/O-bound, so one core can run several concurrently.
HTTP = Transport.using(send_http, threads=8)


def _prepare_request(request: Request) -> Request:
    """Encode the request's URL and move any credentials in it to a Basic auth header."""
    scheme, authority, path, query, _ = urllib.parse.urlsplit(request.url)
    userinfo, _, host = authority.rpartition("@")
    path, query = (
        urllib.parse.quote(part, safe=_URL_SAFE_CHARS) for part in (path, query)
    )
    url = urllib.parse.urlunsplit(
        (scheme, host.encode("idna").decode(), path or "/", query, "")
    )
    headers = {"Accept-Encoding": "gzip, deflate", **request.headers}
    if userinfo:
        credentials = urllib.parse.unquote_to_bytes(
            userinfo + ":" * (":" not in userinfo)
        )
        headers["Authorization"] = f"Basic {base64.b64encode(credentials).decode()}"
    return replace(request, url=url, headers=headers)


def _build_redirect_request(request: Request, status: int, location: str) -> Request:
    """Build the request that follows a redirect.

    Headers and body may contain secrets, so they are forwarded only to the same site (host and
    port). An upgrade from HTTP to HTTPS counts as the same site; a downgrade does not.
    """
    encoded_location = urllib.parse.quote(
        location, safe=_URL_SAFE_CHARS, encoding="latin-1"
    )
    url = urllib.parse.urljoin(request.url, encoded_location)
    source, target = map(urllib.parse.urlsplit, (request.url, url))
    same_host = (source.hostname, source.port) == (target.hostname, target.port)
    same_site = same_host and target.scheme in (source.scheme, "https")
    if status in _METHOD_PRESERVING_REDIRECTS and request.body is not None:
        if not same_site:
            raise ConnectionError(
                "a redirect asked for the request's body at another site"
            )
        return replace(request, url=url)
    return Request(
        "GET", url, request.headers if same_site else {}, timeout=request.timeout
    )


def _decode_body(body: bytes, encodings: str | None) -> bytes:
    for encoding in reversed((encodings or "").lower().split(",")):
        if body and encoding.strip() in _DECODERS:
            try:
                body = _DECODERS[encoding.strip()](body)
            except (OSError, EOFError, zlib.error) as error:
                raise ConnectionError(
                    f"the body is not valid {encoding}: {error}"
                ) from None
    return body
