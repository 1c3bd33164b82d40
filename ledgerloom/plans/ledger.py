"""Ledger table definitions and the jobs that upsert batches of flattened orders into them.

Each stored order records the feed position and receive time of its source row, and each tombstone
records the batch high-water mark. A change is applied only if it is newer than the stored state, so
the ledger converges even if batches and deletes arrive late, are duplicated or are split
differently. All feeds of a ledger must share one increasing sequence of batch IDs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    expr,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from ledgerloom.operators.ledger import (
    get_latest_deletes,
    get_latest_writes,
    compute_net_changes,
    exclude_batches,
)
from ledgerloom.schemas import (
    BATCH_ORDER,
    DELETES,
    INT,
    LEDGER,
    LEDGER_COLUMNS,
    LONG,
    ORDER_KEY,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledgerloom.sources.calls import default_num_partitions
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import REMOVED, Rows, Store, Table, Version

ORDERS = Table(
    "orders",
    build_schema(LEDGER, batch_id=LONG, pos=INT, received_at=TIMESTAMP_NTZ),
    key=(ORDER_KEY,),
)
DELETIONS = Table(
    "deletions", build_schema(DELETES, after_batch_id=LONG), key=(ORDER_KEY,)
)
FINISHED_BATCHES = Table("finished_batches", build_schema(batch_id=LONG))

# A long-running writer compacts the orders table after this many commits (about daily by default).
COMMITS_PER_COMPACTION = 4_096

_HIGHEST_BATCH_KEY = "highest_batch_id"


def init_ledger(spark: SparkSession, location: Location, orders: Rows) -> Version:
    """Overwrite the ledger's orders with ``orders``. Parquet files are referenced, not copied."""
    return Store(spark, location).latest().commit(replace={ORDERS: orders})


def ensure_bucketed(spark: SparkSession, location: Location) -> Version:
    """Bucket the orders table by key if it is unbucketed or due for compaction.

    Bucketing lets readers merge changes without shuffling the orders. Only the ledger's writer may
    call this.
    """
    ledger = Store(spark, location).latest()
    parts = ledger.parts.get(ORDERS.name)
    num_buckets = ledger.buckets(ORDERS)
    if (
        not parts
        or num_buckets
        and sum(part.changes for part in parts) < COMMITS_PER_COMPACTION
    ):
        return ledger
    return ledger.bucket(ORDERS, num_buckets or default_num_partitions(spark))


def read_ledger(spark: SparkSession, location: Location) -> DataFrame:
    """Read the orders from the latest ledger version."""
    return read_orders(Store(spark, location).latest())


def read_orders(ledger: Version) -> DataFrame:
    """Read the orders from the given ledger version."""
    return ledger.read(ORDERS).select(*LEDGER_COLUMNS)


def merge_orders(
    spark: SparkSession,
    location: Location,
    batches: DataFrame,
    deletes: DataFrame | None = None,
) -> Version:
    """Upsert ``batches`` and apply any ``deletes`` in a single commit."""
    return commit_batches(Store(spark, location).latest(), batches, deletes)


def delete_orders(
    spark: SparkSession, location: Location, deletes: DataFrame
) -> Version:
    """Delete the orders listed in ``deletes``. Unknown orders and replays have no effect."""
    ledger = Store(spark, location).latest()
    tombstones = _build_tombstones(
        _filter_new_deletes(deletes, ledger), ledger.progress.get(_HIGHEST_BATCH_KEY)
    )
    removals = tombstones.withColumn(REMOVED, lit(True))
    return ledger.commit(add={ORDERS: removals, DELETIONS: tombstones})


def load_batches(
    spark: SparkSession, location: Location, batches: DataFrame
) -> Version:
    """Merge whole, unprocessed batches and mark them as finished in the same commit."""
    ledger = Store(spark, location).latest()
    pending_batches = exclude_batches(batches, ledger.read(FINISHED_BATCHES))
    completion_markers = {
        FINISHED_BATCHES: pending_batches.select("batch_id").distinct()
    }
    return commit_batches(ledger, pending_batches, together_with=completion_markers)


def commit_batches(
    ledger: Version,
    batches: DataFrame,
    deletes: DataFrame | None = None,
    together_with: Mapping[Table, Rows] | None = None,
) -> Version:
    """Commit one net change per order, along with the rows for other tables in ``together_with``.

    Stored orders are read only to apply deletes or if a batch is at or below the high-water mark.
    """
    changes = get_latest_writes(batches).withColumn(REMOVED, lit(False))
    if deletes is not None:
        deletes = _filter_new_deletes(deletes, ledger)
        changes = compute_net_changes(
            changes, _drop_superseded_deletes(deletes, ledger), REMOVED
        )
    batch_id = col("batch_id")
    high_water_mark = lit(ledger.progress.get(_HIGHEST_BATCH_KEY)).cast(LONG)
    min_late_batch_id, highest_batch_id = batches.agg(
        F.min(when(batch_id <= high_water_mark, batch_id)),
        greatest(F.max(batch_id), high_water_mark),
    ).first()
    if min_late_batch_id is not None:
        changes = _drop_stale_writes(
            changes, ledger.read(ORDERS).filter(batch_id >= min_late_batch_id)
        )
        changes = _drop_deleted_writes(changes, ledger.read(DELETIONS))
    rows_by_table = {ORDERS: changes, **(together_with or {})}
    if deletes is not None:
        rows_by_table[DELETIONS] = _build_tombstones(deletes, highest_batch_id)
    return ledger.commit(
        add=rows_by_table, progress={_HIGHEST_BATCH_KEY: highest_batch_id}
    )


def _filter_new_deletes(deletes: DataFrame, ledger: Version) -> DataFrame:
    """Return the latest delete per order, unless an equal or newer tombstone already exists."""
    tombstones = ledger.read(DELETIONS).selectExpr(
        f"{ORDER_KEY} AS key", "deleted_at AS recorded_at"
    )
    is_recorded = expr(f"{ORDER_KEY} = key AND deleted_at <= recorded_at")
    return get_latest_deletes(deletes).join(tombstones, is_recorded, "left_anti")


def _drop_superseded_deletes(deletes: DataFrame, ledger: Version) -> DataFrame:
    """Drop late-arriving deletes that predate the stored order's ``received_at``."""
    if ledger.progress.get(_HIGHEST_BATCH_KEY) is None:
        return deletes
    stored_orders = ledger.read(ORDERS).selectExpr(f"{ORDER_KEY} AS key", "received_at")
    is_superseded = expr(f"{ORDER_KEY} = key AND deleted_at < received_at")
    return deletes.join(stored_orders, is_superseded, "left_anti")


def _drop_stale_writes(changes: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Drop writes whose order is already stored with the same or a later feed position."""
    stored_offsets = stored_orders.select(
        col(ORDER_KEY).alias("stored_key"), struct(*BATCH_ORDER).alias("stored_place")
    )
    incoming_offset = struct(*BATCH_ORDER)
    stored_offset = col("stored_place")
    is_late = isnotnull("batch_id") & (incoming_offset < stored_offset)
    is_replay = (incoming_offset == stored_offset) & ~col(REMOVED)
    is_stale = (col(ORDER_KEY) == col("stored_key")) & (is_late | is_replay)
    return changes.join(stored_offsets, is_stale, "left_anti")


def _drop_deleted_writes(changes: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Drop writes that predate a previously committed tombstone for the same order."""
    is_received_after_delete = equal_null(
        col("received_at") > col("deleted_at"), lit(True)
    )
    predates_delete = (
        col("batch_id") <= col("after_batch_id")
    ) & ~is_received_after_delete
    is_deleted = (
        (col(ORDER_KEY) == col("deleted_key")) & predates_delete & ~col(REMOVED)
    )
    return changes.join(
        tombstones.withColumnRenamed(ORDER_KEY, "deleted_key"), is_deleted, "left_anti"
    )


def _build_tombstones(deletes: DataFrame, highest_batch_id: int | None) -> DataFrame:
    return get_latest_deletes(deletes).withColumn(
        "after_batch_id", lit(highest_batch_id).cast(LONG)
    )
