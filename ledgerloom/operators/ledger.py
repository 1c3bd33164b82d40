"""Merge incoming orders into the ledger.

Incoming rows are ordered by their feed position, ``(batch_id, pos)``. The last write wins and
replaces the entire row: nulls overwrite existing values, and ``updated_at`` is never compared. The
feed is always deduplicated to one row per order before it is joined to the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    equal_null,
    isnotnull,
    struct,
    when,
)

from ledgerloom.functions.orders import concat_matching_names
from ledgerloom.operators.keyed import (
    get_latest_per_key,
    filter_to_incoming_orders,
    get_distinct_order_keys,
    with_membership,
)
from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.schemas import BATCH_ORDER, LEDGER_VALUES, ORDER_KEY


def get_latest_writes(batches: DataFrame) -> DataFrame:
    """Return the latest row for each order, by feed position."""
    return get_latest_per_key(batches, [ORDER_KEY], BATCH_ORDER)


def get_latest_deletes(deletes: DataFrame) -> DataFrame:
    """Return the latest ``deleted_at`` for each order."""
    return deletes.groupBy(ORDER_KEY).agg(F.max("deleted_at").alias("deleted_at"))


def exclude_batches(batches: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``batch_id`` is in ``excluded``. Salted, as one batch may dominate the feed."""
    hot_keys = HotKeys.find(batches, "batch_id")
    return salted_join(
        batches, excluded.select("batch_id"), ["batch_id"], hot_keys, "left_anti"
    )


def count_writes(batches: DataFrame) -> DataFrame:
    """Count the writes per order. A redelivered batch counts only once."""
    return batches.groupBy(ORDER_KEY).agg(count_distinct(*BATCH_ORDER).alias("writes"))


def classify(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Return one row per incoming order, flagging whether it already exists in the ledger."""
    return with_membership(
        get_distinct_order_keys(batches),
        filter_to_incoming_orders(ledger, batches),
        "is_known",
    )


def new_orders(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the latest write for each order that is not in the ledger."""
    return get_latest_writes(batches).join(
        filter_to_incoming_orders(ledger, batches), ORDER_KEY, "left_anti"
    )


def matched_orders(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the latest write for each order that is already in the ledger."""
    return get_latest_writes(batches).join(
        filter_to_incoming_orders(ledger, batches), ORDER_KEY, "left_semi"
    )


def insert_new(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Insert new orders into the ledger, leaving existing orders unchanged."""
    return ledger.unionByName(new_orders(ledger, batches).select(*ledger.columns))


def update_matched(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Overwrite existing orders in the ledger, ignoring new orders."""
    unmatched = ledger.join(get_distinct_order_keys(batches), ORDER_KEY, "left_anti")
    return unmatched.unionByName(
        matched_orders(ledger, batches).select(*ledger.columns)
    )


def upsert(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Upsert batches into the ledger. ``batch_id`` is the source batch, null for untouched rows."""
    unmatched = ledger.join(get_distinct_order_keys(batches), ORDER_KEY, "left_anti")
    latest_writes = get_latest_writes(batches).select(*ledger.columns, "batch_id")
    return unmatched.unionByName(latest_writes, allowMissingColumns=True)


def compute_net_changes(
    writes: DataFrame, deletes: DataFrame, flag_column: str
) -> DataFrame:
    """Combine latest writes and deletes into one row per order; ``flag_column`` marks deletions.

    An order received again after its latest delete is reinserted. On a tie, the delete wins.
    """
    joined = writes.join(get_latest_deletes(deletes), ORDER_KEY, "full")
    is_deleted = coalesce(
        col("deleted_at") >= col("received_at"), isnotnull("deleted_at")
    )
    return joined.withColumn(flag_column, is_deleted).drop("deleted_at")


def compare(ledger: DataFrame, batches: DataFrame) -> DataFrame:
    """Classify each order's latest write as ``insert``, ``update`` or ``unchanged``."""
    existing = filter_to_incoming_orders(ledger, batches)
    stored_values = existing.select(ORDER_KEY, struct(*LEDGER_VALUES).alias("stored"))
    changed_columns = concat_matching_names(
        {name: ~equal_null(name, f"stored.{name}") for name in LEDGER_VALUES}
    )
    in_ledger = isnotnull("stored")
    op = (
        when(~in_ledger, "insert")
        .when(isnotnull("changed_columns"), "update")
        .otherwise("unchanged")
    )
    return (
        get_latest_writes(batches)
        .join(stored_values, ORDER_KEY, "left")
        .withColumn("changed_columns", when(in_ledger, changed_columns))
        .select(ORDER_KEY, op.alias("op"), "changed_columns")
    )
