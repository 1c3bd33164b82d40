"""Error formatting for persisted logs, with secrets redacted."""

from __future__ import annotations

import re

_REDACTED = "***"

# Potentially sensitive parts of a message: URL credentials, query strings, authorization header
# values, and values assigned to credential-like names.
_SECRET_PATTERNS = [
    re.compile(r"(://)[^/\s]*(?=@)"),
    re.compile(r"(\S\?)[^\s'\"]+"),
    re.compile(r"(?i)(\b(?:bearer|basic) +)[^\s'\"]+"),
    re.compile(
        r"""(?i)((?:password|token|secret|key)["']? *[:=] *)(?:"[^"]*"|'[^']*'|\S+)"""
    ),
]


def describe_error(error: BaseException, *secrets: str | None) -> str:
    """Return the error's type and message, redacting ``secrets`` and any likely credentials."""
    message = str(error)
    for secret in sorted(filter(None, secrets), key=len, reverse=True):
        message = message.replace(secret, _REDACTED)
    for pattern in _SECRET_PATTERNS:
        message = pattern.sub(rf"\1{_REDACTED}", message)
    return f"{type(error).__name__}: {message}" if message else type(error).__name__
