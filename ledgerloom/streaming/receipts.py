"""Streaming queries that collect receipts and track orders with a missing receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.customers import affected_customers, only_for
from ledgerloom.operators.keyed import upsert_by_key
from ledgerloom.operators.receipts import summarize_backlog
from ledgerloom.plans.collector import ReceiptCollector
from ledgerloom.schemas import (
    CUSTOMER_KEY,
    BOOLEAN,
    LONG,
    ORDER_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledgerloom.scratch import temporary_table
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import REMOVED, Store, Table, Version
from ledgerloom.streaming.runner import (
    EVERY_20_SECONDS,
    Trigger,
    start_aggregate,
    start_stream,
    create_tick_stream,
)

PENDING = Table(
    "pending",
    build_schema(
        partner_order_id=STRING,
        customer_code=STRING,
        has_link=BOOLEAN,
        created_at=TIMESTAMP_NTZ,
    ),
    key=(ORDER_KEY,),
)
BACKLOG = Table(
    "backlog",
    build_schema(
        customer_code=STRING,
        pending_orders=LONG,
        without_url=LONG,
        oldest_created_at=TIMESTAMP_NTZ,
    ),
    key=(CUSTOMER_KEY,),
    null_key=True,
)


def start_collector(
    collector: ReceiptCollector,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
    schedule: DataFrame | None = None,
) -> StreamingQuery:
    """Run a collector cycle on every trigger, or for each ``cycle_no`` in ``schedule`` if given.

    Cycles don't depend on ledger updates, so failures are retried even when no new orders arrive.
    """
    if schedule is None:
        tick_stream = create_tick_stream(collector.spark)
        return start_stream(
            tick_stream, lambda _: collector.run_cycle(), checkpoint, trigger
        )
    return start_stream(
        schedule.select("cycle_no"), collector.run_cycles, checkpoint, trigger
    )


def start_backlog(
    orders: DataFrame,
    registrations: DataFrame,
    location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Maintain the per-customer receipt backlog from streams of new orders and registrations.

    A registration can arrive before its order or arbitrarily late, which rules out a time-bounded
    stream-stream join. Instead, the streams are unioned and aggregated by order key.
    """
    order_events = orders.selectExpr(
        ORDER_KEY,
        CUSTOMER_KEY,
        "created_at",
        "coalesce(document_url <> '', false) AS has_link",
    )
    registration_events = registrations.selectExpr(ORDER_KEY, f"true AS {REMOVED}")
    order_states = (
        order_events.unionByName(registration_events, allowMissingColumns=True)
        .groupBy(ORDER_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in (CUSTOMER_KEY, "created_at", "has_link")
            ),
            F.max(REMOVED).isNotNull().alias(REMOVED),
        )
    )
    store = Store(orders.sparkSession, location)

    def process_batch(batch_df: DataFrame) -> None:
        with temporary_table(
            batch_df.filter(isnotnull("has_link")), "backlog"
        ) as changed_orders:
            _update_backlog(store.latest(), changed_orders)

    return start_aggregate(order_states, process_batch, checkpoint, trigger)


def _update_backlog(version: Version, changes: DataFrame) -> Version:
    """Upsert order changes into the pending table and recompute affected customers' backlog."""
    pending = version.read(PENDING)
    updated_pending = upsert_by_key(pending, changes, [ORDER_KEY]).filter(
        f"{REMOVED} IS NOT TRUE"
    )
    customers = affected_customers(
        pending, changes, written=changes.filter(~col(REMOVED))
    )
    backlog = only_for(customers, summarize_backlog(updated_pending))
    is_cleared = isnull("pending_orders")
    return version.commit(
        add={PENDING: changes, BACKLOG: backlog.withColumn(REMOVED, is_cleared)}
    )
