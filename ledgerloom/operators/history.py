"""Reconstruct the change history of each order, which ledger upserts overwrite.

An order's history is its ledger row, if any, followed by its batch rows in arrival order. Some
orders are redelivered indefinitely, so :class:`~.sequences.Sequences` is used to handle the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from ledgerloom.operators.keyed import filter_to_incoming_orders
from ledgerloom.operators.sequences import Sequences
from ledgerloom.schemas import BATCH_ORDER, LEDGER_VALUES, ORDER_KEY

# Columns whose old and new values are included in change events.
TRACKED_COLUMNS = ("status", "customer_code", "payment_amount")

_CHANGE_TYPES = ("filled", "erased", "altered", "unchanged")


def with_previous_state(
    batches: DataFrame, ledger: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each distinct batch row with the prior state's ``columns`` in a ``previous`` struct.

    ``previous`` is null for a new order, and ``following`` is null for an order's latest write.
    """
    states = _states(batches, filter_to_incoming_orders(ledger, batches), columns)
    sequences = Sequences(batches, ORDER_KEY, BATCH_ORDER)
    return sequences.line_up(states, previous=columns).filter(isnotnull("batch_id"))


def change_events(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return insert and update events with old and new values, skipping no-op writes."""
    change_columns = []
    for name in TRACKED_COLUMNS:
        change_columns += [
            col(f"previous.{name}").alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        ]
    op = when(isnull("previous"), "insert").otherwise("update")
    return (
        with_previous_state(batches, ledger, LEDGER_VALUES)
        .filter(~equal_null("previous", struct(*LEDGER_VALUES)))
        .select(*BATCH_ORDER, ORDER_KEY, op.alias("op"), *change_columns)
    )


def stale_overwrites(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find writes that overwrote a state with a later ``updated_at``; flag those still current."""
    return (
        with_previous_state(batches, ledger, ["updated_at", "status"])
        .filter("updated_at < previous.updated_at")
        .select(
            *BATCH_ORDER,
            ORDER_KEY,
            "updated_at",
            col("previous.updated_at").alias("replaced_updated_at"),
            "status",
            col("previous.status").alias("replaced_status"),
            isnull("following").alias("is_last"),
        )
    )


def count_field_changes(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count updates per ledger column by change type: filled, erased, altered or unchanged."""
    type_code = _CHANGE_TYPES.index
    change_codes = [
        when(equal_null(name, f"previous.{name}"), type_code("unchanged"))
        .when(isnull(f"previous.{name}"), type_code("filled"))
        .when(isnull(name), type_code("erased"))
        .otherwise(type_code("altered"))
        for name in LEDGER_VALUES
    ]
    # There are few distinct change patterns, so pre-aggregate them before exploding by column.
    updates = with_previous_state(batches, ledger, LEDGER_VALUES).filter(
        isnotnull("previous")
    )
    pattern_counts = updates.groupBy(array(*change_codes).alias("effects")).count()
    column_names = lit(list(LEDGER_VALUES))
    by_column = explode(map_from_arrays(column_names, "effects")).alias(
        "column_name", "effect"
    )
    # Emit a row for every column, even if there are no updates.
    all_columns = batches.sparkSession.tvf.explode(column_names).toDF("column_name")
    totals = [
        F.sum(
            when(col("effect") == type_code(change_type), col("count")).otherwise(0)
        ).alias(change_type)
        for change_type in _CHANGE_TYPES
    ]
    change_counts = pattern_counts.select(by_column, "count").unionByName(
        all_columns, allowMissingColumns=True
    )
    return change_counts.groupBy("column_name").agg(*totals)


def build_status_periods(batches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build a validity interval for each run of an order's status, based on arrival time."""
    sequences = Sequences(batches, ORDER_KEY, BATCH_ORDER)
    states = _states(batches, ledger, ["status"])
    start = when(col("starts_run"), col("received_at"))
    end = when(col("ends_run"), col("following.received_at"))
    return (
        sequences.with_runs(states, "status", following=["received_at"])
        .groupBy(ORDER_KEY, col("run_no").cast("int").alias("period_no"), "status")
        .agg(
            F.max(start).alias("valid_from"),
            F.max(end).alias("valid_to"),
            count("batch_id").alias("writes"),
        )
    )


def _states(batches: DataFrame, ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Union batch rows and ledger rows. Ledger rows have a null position, so they sort first."""
    writes = batches.select(ORDER_KEY, *BATCH_ORDER, "received_at", *columns)
    return writes.unionByName(
        ledger.select(ORDER_KEY, *columns), allowMissingColumns=True
    )
