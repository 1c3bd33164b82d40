"""Parse, validate and flatten JSON snapshots into order rows.

A snapshot is one API response: a row with ``snapshot_id`` and ``payload``, normally a JSON array of
order records. Each snapshot is parsed and validated within its own row, so these transformations
need no shuffle and each payload is parsed once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    octet_length,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    transform,
    when,
    zip_with,
)

from ledgerloom.functions import json_values
from ledgerloom.functions.json_values import get_field, to_text
from ledgerloom.functions.records import (
    VALIDATED_COLUMNS,
    convert_records,
    build_record_schema,
)
from ledgerloom.functions.verbatim import restored_text
from ledgerloom.operators.parsing import (
    REPARSED_COLUMN,
    document_as,
    is_json,
    is_too_large,
    with_column_evaluated_once,
    with_parsed_json,
)
from ledgerloom.schemas import LEDGER, LEDGER_COLUMNS, LONG, ORDER_KEY, STRING


def explode_records(snapshots: DataFrame) -> DataFrame:
    """Explode payloads into one row per element, with ``pos``, VARIANT ``record`` and ``order_id``."""
    other_columns = [name for name in snapshots.columns if name != "payload"]
    elements = posexplode(document_as("array<variant>")).alias("pos", "record")
    records = with_parsed_json(snapshots, "payload").select(*other_columns, elements)
    return records.withColumn("order_id", to_text(get_field("record", "order_id")))


def drop_keyless(records: DataFrame) -> DataFrame:
    """Drop records with a null ``order_id``. ``0`` and ``""`` are valid keys."""
    return records.filter(isnotnull("order_id"))


def classify_records(records: DataFrame) -> DataFrame:
    """Return each record as JSON text, classified as ``keyed``, ``keyless`` or ``not_object``."""
    kind = (
        when(isnotnull("order_id"), "keyed")
        .when(json_values.is_object(col("record")), "keyless")
        .otherwise("not_object")
    )
    record_json = json_values.to_json(col("record"))
    return records.select(
        "snapshot_id",
        "pos",
        kind.alias("kind"),
        "order_id",
        record_json.alias("record"),
    )


def extract_record_times(records: DataFrame) -> DataFrame:
    """Parse ``created_at`` and ``updated_at``, flagging non-blank values that fail to parse."""
    timestamps, invalid_flags = [], []
    for event in ("created", "updated"):
        value = get_field("record", f"{event}_at")
        timestamp = json_values.parse_timestamp(to_text(value))
        is_invalid = timestamp.isNull() & ~json_values.is_blank(to_text(value), value)
        timestamps.append(timestamp.alias(f"{event}_at"))
        invalid_flags.append(is_invalid.alias(f"{event}_bad"))
    return records.select("snapshot_id", "pos", *timestamps, *invalid_flags)


def extract_record_amounts(records: DataFrame) -> DataFrame:
    """Parse each record's payment amount and classify it as ``ok``, ``blank`` or ``bad``."""
    value = get_field("record", "payment_amount")
    amount = json_values.parse_amount(to_text(value), value)
    is_blank = json_values.is_blank(to_text(value), value)
    status = when(amount.isNotNull(), "ok").when(is_blank, "blank").otherwise("bad")
    return records.select(
        "snapshot_id", "pos", amount.alias("payment_amount"), status.alias("verdict")
    )


def extract_record_users(records: DataFrame) -> DataFrame:
    """Extract the username and JSON type of each record's ``responsible_user`` field."""
    user = get_field("record", "responsible_user")
    return records.select(
        "snapshot_id",
        "pos",
        "order_id",
        json_values.json_type(schema_of_variant(user)).alias("user_type"),
        to_text(get_field(user, "username")).alias("responsible_user_username"),
    )


def inspect_snapshots(snapshots: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Validate and convert every record, and accept or reject each snapshot.

    A snapshot is rejected if its payload is ``missing``, ``malformed``, ``too_large`` for Spark or
    ``not_array``, or, unless ``lenient``, if it contains a ``bad_record``. A rejected snapshot
    yields one row with its ``reason`` and ``payload``. An accepted snapshot yields one row per
    element, with ``pos``, ``faults`` and the ledger columns, or one row with a null ``pos`` if it
    is empty. Every row includes its snapshot's record count (``records``) and ``first_bad_pos``.

    Filter the result with :func:`get_valid_orders`, :func:`get_invalid_records` or
    :func:`get_rejected_snapshots`.
    """
    return _inspect_columns(snapshots, LEDGER_COLUMNS, lenient)


def check_snapshots(snapshots: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Validate like :func:`inspect_snapshots`, but read only the columns that validation needs."""
    return _inspect_columns(snapshots, VALIDATED_COLUMNS, lenient)


def is_valid_order() -> Column:
    """Return whether an inspected row has an order key and no validation errors."""
    return isnotnull(ORDER_KEY) & isnull("faults")


def get_valid_orders(inspected: DataFrame) -> DataFrame:
    """Return the valid records as ledger rows, with ``snapshot_id`` and ``pos``."""
    return inspected.filter(is_valid_order()).select(
        "snapshot_id", "pos", *LEDGER_COLUMNS
    )


def get_invalid_records(inspected: DataFrame) -> DataFrame:
    """Return the records dropped in lenient mode, with their validation errors and JSON text."""
    order_id = col(ORDER_KEY).alias("order_id")
    invalid_records = inspected.filter(isnotnull("faults"))
    return invalid_records.select("snapshot_id", "pos", order_id, "faults", "record")


def get_rejected_snapshots(inspected: DataFrame) -> DataFrame:
    """Return the rejected snapshots, with the rejection reason and the raw payload."""
    size = octet_length("payload").cast(LONG).alias("payload_bytes")
    return inspected.filter(isnotnull("reason")).select(
        "snapshot_id",
        "request_id",
        "reason",
        size,
        "records",
        "first_bad_pos",
        "payload",
    )


def _inspect_columns(
    snapshots: DataFrame, columns: Collection[str], lenient: bool
) -> DataFrame:
    parsed = with_parsed_json(
        snapshots.select("snapshot_id", "request_id", "payload"), "payload"
    )
    records = document_as(f"array<{build_record_schema(columns)}>")
    converted = with_column_evaluated_once(
        parsed, "elements", convert_records(records, columns)
    )
    first_invalid = array_position(transform("elements.faults", isnotnull), True)
    validated = with_column_evaluated_once(
        converted, "first_bad_pos", (nullifzero(first_invalid) - 1).cast("int")
    )

    has_invalid_record = isnotnull("first_bad_pos")
    reason = (
        when(isnull("payload"), "missing")
        .when(~is_json(), "malformed")
        .when(is_too_large(), "too_large")
        .when(isnull("elements"), "not_array")
    )
    elements = col("elements")
    if lenient:
        raw_records = when(has_invalid_record, document_as("array<variant>")).otherwise(
            array()
        )
        elements = zip_with(elements, raw_records, _with_text_if_invalid)
    else:
        reason = reason.when(has_invalid_record, "bad_record")
    snapshot_columns = (
        "snapshot_id",
        "request_id",
        "reason",
        "payload",
        "records",
        "first_bad_pos",
    )
    classified = validated.withColumns(
        {
            "reason": reason,
            "payload": when(reason.isNotNull(), col("payload")),
            "records": array_size("elements").cast(LONG),
            "elements": when(reason.isNull(), elements),
        }
    )
    exploded = classified.select(
        *snapshot_columns,
        REPARSED_COLUMN,
        posexplode_outer("elements").alias("pos", "item"),
    )
    record_json = col("item.record") if lenient else lit(None).cast("string")
    flattened = exploded.select(
        *snapshot_columns,
        REPARSED_COLUMN,
        "pos",
        "item.faults",
        record_json.alias("record"),
        "item.order.*",
    )
    return _with_restored_texts(
        flattened, [name for name in columns if LEDGER[name].dataType == STRING]
    )


def _with_restored_texts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Restore the original text of ``columns`` in the few rows whose payload was reparsed."""
    restored = when(col(REPARSED_COLUMN), transform(array(*columns), restored_text))
    replacements = {
        name: expr(f"coalesce({REPARSED_COLUMN}[{i}], {name})")
        for i, name in enumerate(columns)
    }
    return (
        df.withColumn(REPARSED_COLUMN, restored)
        .withColumns(replacements)
        .drop(REPARSED_COLUMN)
    )


def _with_text_if_invalid(element: Column, original: Column) -> Column:
    record_json = when(element["faults"].isNotNull(), json_values.to_json(original))
    return element.withField("record", record_json)
