"""Strict, lossless parsing of JSON string columns. Typical input is parsed only once."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerloom.functions import verbatim
from ledgerloom.schemas import LONG, STRING
from ledgerloom.session import limit_python_batches

DOCUMENT_COLUMN = "_document"
REPARSED_COLUMN = "_reread"


def with_parsed_json(df: DataFrame, json_column: str) -> DataFrame:
    """Parse ``json_column``, adding ``DOCUMENT_COLUMN`` and ``REPARSED_COLUMN``.

    Use the helpers below to read the result.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, and accepted only if that is the second element.

    Only text that Spark rejects or might round falls back to Python, which determines its validity.
    If it is valid, ``REPARSED_COLUMN`` is true and Spark parses its
    :mod:`~ledgerloom.functions.verbatim` form.
    """
    limit_python_batches(df.sparkSession)
    sentinel = xxhash64(json_column).cast(STRING)
    wrapped = try_parse_json(
        concat(lit("["), json_column, lit(',"'), sentinel, lit('"]'))
    )
    is_fully_parsed = try_variant_get(DOCUMENT_COLUMN, "$[1]", "string") == sentinel
    parsed = with_column_evaluated_once(
        df,
        DOCUMENT_COLUMN,
        when(~col(json_column).rlike(verbatim.INEXACT_NUMBER), wrapped),
    )
    parsed = with_column_evaluated_once(
        parsed, DOCUMENT_COLUMN, when(is_fully_parsed, col(DOCUMENT_COLUMN))
    )

    fallback_text = when(isnull(DOCUMENT_COLUMN), col(json_column))
    normalized = with_column_evaluated_once(
        parsed,
        REPARSED_COLUMN,
        arrow_udf(_normalize_timestamp_strings, STRING)(fallback_text),
    )
    reparsed = with_column_evaluated_once(
        normalized,
        DOCUMENT_COLUMN,
        coalesce(DOCUMENT_COLUMN, try_parse_json(REPARSED_COLUMN)),
    )
    return reparsed.withColumn(REPARSED_COLUMN, isnotnull(REPARSED_COLUMN))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse a payload many times. It can't inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def is_json() -> Column:
    """Return whether the input was exactly one valid JSON value."""
    return isnotnull(DOCUMENT_COLUMN) | col(REPARSED_COLUMN)


def is_too_large() -> Column:
    """Return whether valid JSON exceeds Spark's limits: 128 MiB, or 50,000 characters per key."""
    return isnull(DOCUMENT_COLUMN) & col(REPARSED_COLUMN)


def document_as(data_type: str, path: str | None = None) -> Column:
    """Cast the document, or its field at a dotted ``path``. Values that can't be cast become null.

    Strings in the result must still be passed to
    :func:`~ledgerloom.functions.verbatim.restored_text`.
    """
    return try_variant_get(
        DOCUMENT_COLUMN, f"$[0].{path}" if path else "$[0]", data_type
    )


def array_length() -> Column:
    """Return the document's length if it is a JSON array, otherwise null."""
    return array_size(document_as("array<struct<>>")).cast(LONG)


def _normalize_timestamp_strings(texts: pa.Array) -> pa.Array:
    normalized = (
        verbatim.normalize_json(text) if text else None for text in texts.to_pylist()
    )
    return pa.array(
        [document and f"[{document}]" for document in normalized], pa.string()
    )
