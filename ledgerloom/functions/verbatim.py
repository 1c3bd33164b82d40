"""Preserve JSON values that Spark's parser would round or reject.

Spark parses numbers with an exponent or more than 38 digits as doubles, and rejects very long
strings and deep nesting. :func:`normalize_json` wraps the JSON text of each such value in an array
of tagged chunks that Spark can parse normally. The column functions here unwrap those values.
"""

from __future__ import annotations

import json
import re
from contextlib import suppress

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, regexp_replace, replace, when

# Matches every array element or field value that Spark would parse as a double. May produce false
# positives inside strings.
INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[\d.]{39}|\d[\d.]*+[eE])"

_WRAPPER_MARKER = "verbatim5f1c9e0a7b3d"
_QUOTE = f"{_WRAPPER_MARKER}q"
_BACKSLASH = f"{_WRAPPER_MARKER}b"
_WRAPPER_PATTERN = rf'[\[,]\{{"{_WRAPPER_MARKER}_\w+":"([^"]*+)"\}}\]?'

_CHUNK_CHARS = 1 << 20
_MAX_DEPTH = 100

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|([\[{])|([\]}])', re.DOTALL)
_EXACT_NUMBER = re.compile(r"-?[\d.]{1,38}")
_ZERO = re.compile(r"-?[0.]+([eE].*)?")


class _NumberLiteral(str):
    """The original source text of a JSON number."""


def normalize_json(text: str) -> str | None:
    """Rewrite JSON so Spark parses it losslessly; None if it is not a single valid JSON value.

    For duplicate keys, the last value is kept.
    """
    try:
        with suppress(RecursionError):
            return _serialize_json(_parse_json(text))
        return _serialize_json(_parse_json(_limit_depth(text)))
    except ValueError:
        return None


def restore_json(text: Column) -> Column:
    """Restore all wrapped values in JSON text serialized by Spark."""
    return when(text.contains(_WRAPPER_MARKER), _unwrap_value(text)).otherwise(text)


def restored_text(text: Column) -> Column:
    """Restore wrapped values in a VARIANT cast to string, leaving top-level strings unquoted."""
    original = _unwrap_value(text)
    as_array = concat(lit("["), original, lit("]"))
    unquoted = from_json(as_array, "array<string>", {"maxStringLen": str(2**31 - 1)})[0]
    is_string = text.startswith(f'[{{"{_WRAPPER_MARKER}_string"')
    return (
        when(~text.contains(_WRAPPER_MARKER), text)
        .when(is_string, unquoted)
        .otherwise(original)
    )


def get_wrapper_schema(value_type: str) -> str:
    """Return the ``schema_of_variant`` result for a wrapped ``number`` or ``string``."""
    return f"ARRAY<OBJECT<{_WRAPPER_MARKER}_{value_type}: STRING>>"


def _unwrap_value(text: Column) -> Column:
    escaped = regexp_replace(text, _WRAPPER_PATTERN, "$1")
    return replace(replace(escaped, lit(_QUOTE), lit('"')), lit(_BACKSLASH), lit("\\"))


def _wrap_value(text: str, value_type: str) -> str:
    escaped = (
        re.sub(r"[\t\n\r]", " ", text).replace('"', _QUOTE).replace("\\", _BACKSLASH)
    )
    chunks = (
        escaped[offset : offset + _CHUNK_CHARS]
        for offset in range(0, len(escaped), _CHUNK_CHARS)
    )
    return (
        "["
        + ",".join(
            f'{{"{_WRAPPER_MARKER}_{value_type}":"{chunk}"}}' for chunk in chunks
        )
        + "]"
    )


def _parse_json(text: str) -> object:
    # NaN and Infinity are not valid JSON, so use ``int`` to reject them.
    return json.loads(
        text, parse_int=_NumberLiteral, parse_float=_NumberLiteral, parse_constant=int
    )


def _limit_depth(text: str) -> str:
    """Wrap values deeper than ``_MAX_DEPTH``, validating in layers to avoid the recursion limit."""
    layers, depth, copied_until, start = [[]], 0, 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        is_opening, is_closing = map(bool, token.groups())
        depth -= is_closing
        if (is_opening or is_closing) and depth > 0 and depth % _MAX_DEPTH == 0:
            boundary = token.start() if is_opening else token.end()
            layers[-1].append(text[copied_until:boundary])
            copied_until = boundary
            is_outermost = depth == _MAX_DEPTH
            if is_opening:
                layers.append([])
                start = boundary if is_outermost else start
            else:
                _parse_json("".join(layers.pop()))
                layers[-1].append(
                    _wrap_value(text[start:boundary], "nested")
                    if is_outermost
                    else "[]"
                )
        depth += is_opening
    if depth:
        raise ValueError("the brackets don't match")
    return "".join([*layers[0], text[copied_until:]])


def _serialize_json(value: object, depth: int = 0) -> str:
    if depth > 2 * _MAX_DEPTH:
        raise RecursionError("the value has to be made shallow first")
    if isinstance(value, dict):
        fields = [
            f"{json.dumps(key)}:{_serialize_json(item, depth + 1)}"
            for key, item in value.items()
        ]
        return "{" + ",".join(fields) + "}"
    if isinstance(value, list):
        return (
            "[" + ",".join([_serialize_json(item, depth + 1) for item in value]) + "]"
        )
    if isinstance(value, _NumberLiteral):
        if _EXACT_NUMBER.fullmatch(value):
            return str(value)
        return "0" if _ZERO.fullmatch(value) else _wrap_value(value, "number")
    if isinstance(value, str) and len(value) > _CHUNK_CHARS:
        text = (
            json.dumps(value, ensure_ascii=False)
            .encode(errors="backslashreplace")
            .decode()
        )
        return _wrap_value(text, "string")
    return json.dumps(value)
