"""Column expressions for parsing JSON values of unknown type.

Values are stored as VARIANT because the feed distinguishes a missing field from ``null``, and
``0`` from ``"0"``; parsing into a fixed schema would lose both distinctions.
A missing field is SQL NULL. These functions never raise, regardless of the input value.

Casting a VARIANT to a string is expensive, so the parsers take the ``text`` returned by
:func:`to_text` and only inspect ``value`` when its type matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import schema_of_variant, substring, try_variant_get, when

from ledgerloom.functions.verbatim import (
    restore_json,
    restored_text,
    get_wrapper_schema,
)
from ledgerloom.schemas import INT, MONEY, STRING, TIMESTAMP_NTZ

# Spark's string representations of the JSON values treated as blank, besides null and "".
_BLANK_LITERALS = ("false", "0", "[]", "{}")

# Accepted formats for a status, an order timestamp and an amount.
_INTEGER = r"\A[+-]?\d+\z"
_DATE_OR_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?\z"
_DECIMAL = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_WHOLE_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def get_field(value: Column | str, path: str, target_type: str = "variant") -> Column:
    """Return the field at a dotted ``path``; null if it is missing or a parent is not an object."""
    return try_variant_get(value, f"$.{path}", target_type)


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def is_string(value: Column) -> Column:
    """Return whether the value is a JSON string."""
    return schema_of_variant(value).isin("STRING", get_wrapper_schema("string"))


def is_blank(text: Column, value: Column) -> Column:
    """Return whether the value is missing, null, false, numeric zero, ``""``, ``[]`` or ``{}``."""
    return (
        text.isNull() | (text == "") | (text.isin(*_BLANK_LITERALS) & ~is_string(value))
    )


def json_type(variant_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type name."""
    return (
        when(variant_type.isin("STRING", get_wrapper_schema("string")), "string")
        .when(variant_type == get_wrapper_schema("number"), "number")
        .when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isNotNull(), "number")
    )


def to_text(value: Column) -> Column:
    """Return strings unchanged, null for JSON null, and the JSON text of any other value."""
    return restored_text(value.try_cast(STRING))


def to_json(value: Column) -> Column:
    """Serialize the value to equivalent JSON text."""
    return restore_json(F.to_json(value))


def parse_status(text: Column) -> Column:
    """Parse a 32-bit integer from a number or digit string; null for anything else."""
    return when(text.rlike(_INTEGER), text.try_cast(INT))


def parse_timestamp(text: Column) -> Column:
    """Parse a TIMESTAMP_NTZ with second precision; null if the date or time is invalid.

    Fractional seconds and UTC offsets are dropped: the ledger stores the API's wall-clock time.
    """
    truncated = substring(text, 1, _WHOLE_SECONDS_LENGTH)
    return when(truncated.rlike(_DATE_OR_TIME), truncated.try_cast(TIMESTAMP_NTZ))


def parse_amount(text: Column, value: Column) -> Column:
    """Parse a decimal amount, rounded half away from zero to cents; null if blank or invalid.

    The number ``0`` is blank, but the string ``"0"`` is a payment of 0.00.
    """
    # Rounding a value such as 1e-999999999 as a decimal would fail the task.
    is_negligible = F.abs(text.try_cast("double")) < 0.001
    amount = when(is_negligible, "0").otherwise(text).try_cast(MONEY)
    return when(text.rlike(_DECIMAL) & ~is_blank(text, value), amount)
