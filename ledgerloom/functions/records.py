"""Flatten the API's nested order records into ledger rows and report validation errors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, struct, transform, when

from ledgerloom.functions import json_values
from ledgerloom.functions.orders import concat_matching_names
from ledgerloom.schemas import (
    INT,
    LEDGER_FIELDS,
    MONEY,
    ORDER_KEY,
    STRING,
    TIMESTAMP_NTZ,
)

# Ledger columns required to classify a record as valid, invalid or missing its key.
VALIDATED_COLUMNS = (
    ORDER_KEY,
    *(name for name, data_type, _ in LEDGER_FIELDS if data_type != STRING),
)

# Fields that must be JSON objects when present. ``responsible_user`` may have any type.
_STRICT_OBJECTS = ("partner", "payment_details", "additional_info")

# Fields where a blank value such as 0 or false is treated as null.
_BLANK_ALLOWED_PATHS = tuple(
    path for _, data_type, path in LEDGER_FIELDS if data_type in (TIMESTAMP_NTZ, MONEY)
)


def is_known_field(parent: Column, name: Column) -> Column:
    """Return whether the loader reads field ``name`` of ``parent`` (null for top-level fields)."""
    paths = [path for _, _, path in LEDGER_FIELDS]
    is_known_top_level = name.isin([path.partition(".")[0] for path in paths])
    return when(parent.isNull(), is_known_top_level).otherwise(
        concat_ws(".", parent, name).isin(paths)
    )


def build_record_schema(columns: Collection[str]) -> str:
    """Build the record schema needed to populate the given ledger columns.

    Most fields are read directly as strings; the rest keep their JSON type for validation.
    """
    field_types = dict.fromkeys((*_STRICT_OBJECTS, *_BLANK_ALLOWED_PATHS), "variant")
    for name, _, path in LEDGER_FIELDS:
        if name in columns:
            root, _, child = path.partition(".")
            field_types.setdefault(root, "variant" if child else "string")
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in field_types.items()
    )
    return f"struct<{fields}>"


def convert_records(records: Column, columns: Collection[str]) -> Column:
    """Convert an array of records to an array of ``(order, faults)`` structs.

    Records must match :func:`build_record_schema` for ``columns``. ``order`` contains those ledger
    columns, which must include ``VALIDATED_COLUMNS``. ``faults`` lists the fields that failed
    validation; it is ``record`` for non-object elements, and null for valid records and records
    without a key. Each pass stores intermediate results so the next doesn't recompute them.
    """

    def with_texts(record: Column) -> Column:
        texts = [
            json_values.to_text(record[name]).alias(name)
            for name in _BLANK_ALLOWED_PATHS
        ]
        return struct(record.alias("record"), struct(*texts).alias("texts"))

    def with_order(item: Column) -> Column:
        order = _order(item["record"], item["texts"], columns)
        return struct(item.alias("read"), order.alias("order"))

    def with_validation_errors(item: Column) -> Column:
        errors = _get_validation_errors(
            item["read"]["record"], item["read"]["texts"], item["order"]
        )
        return struct(item["order"].alias("order"), errors.alias("faults"))

    return transform(
        transform(transform(records, with_texts), with_order), with_validation_errors
    )


def _order(record: Column, texts: Column, columns: Collection[str]) -> Column:
    values = []
    for name, data_type, path in LEDGER_FIELDS:
        if name not in columns:
            continue
        root, _, child = path.partition(".")
        if data_type == INT:
            value = json_values.parse_status(record[root])
        elif data_type == TIMESTAMP_NTZ:
            value = json_values.parse_timestamp(texts[root])
        elif data_type == MONEY:
            value = json_values.parse_amount(texts[root], record[root])
        else:
            value = (
                json_values.get_field(record[root], child, "string")
                if child
                else record[root]
            )
        values.append(value.alias(name))
    return struct(*values)


def _get_validation_errors(record: Column, texts: Column, order: Column) -> Column:
    error_conditions = {
        name: record[name].isNotNull() & ~json_values.is_object(record[name])
        for name in _STRICT_OBJECTS
    }
    for name, data_type, path in LEDGER_FIELDS:
        if data_type == INT:
            error_conditions[path] = order[name].isNull() & record[path].isNotNull()
        elif data_type != STRING:
            error_conditions[path] = order[name].isNull() & ~json_values.is_blank(
                texts[path], record[path]
            )
    return when(record.isNull(), "record").when(
        order[ORDER_KEY].isNotNull(), concat_matching_names(error_conditions)
    )
