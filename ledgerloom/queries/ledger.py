"""Queries that merge orders into the ledger and report on the ledger and its history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from ledgerloom import schemas
from ledgerloom.operators import customers, history, ledger, paging, reports
from ledgerloom.operators.keyed import with_membership
from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.plans import journal, migration
from ledgerloom.plans.ledger import merge_orders, read_orders, read_ledger, init_ledger
from ledgerloom.plans.migration import LEDGER_TABLE, REGISTRY_TABLE, SUMMARY_TABLE
from ledgerloom.queries.rehearsal import Sandbox
from ledgerloom.schemas import BATCH_ORDER, CUSTOMER_KEY, LEDGER_COLUMNS, ORDER_KEY
from ledgerloom.scratch import new_scratch_folder
from ledgerloom.sources.database import Database
from ledgerloom.sources.dataset import Dataset

PERIOD_END = datetime(2025, 7, 8)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four ledger columns the collector reads, plus a registry membership flag."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipts()
    orders = read_ledger(spark, sandbox.at.ledger).select(*schemas.RECEIPT_WORK.names)
    return with_membership(orders, sandbox.at.read(spark, "registry"), "registered")


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the incoming feed to the latest row per order, with a ``writes`` count."""
    batches = Dataset(spark, data_dir)["order_batches"]
    latest_writes = ledger.get_latest_writes(batches).join(
        ledger.count_writes(batches), ORDER_KEY
    )
    return latest_writes.select(*BATCH_ORDER, *LEDGER_COLUMNS, "writes")


def classify_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each incoming order already exists in the ledger."""
    data = Dataset(spark, data_dir)
    return ledger.classify(data["order_ledger"], data["order_batches"])


def changed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming order as new, changed or unchanged, and list the changed columns."""
    data = Dataset(spark, data_dir)
    return ledger.compare(data["order_ledger"], data["order_batches"])


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with new orders inserted and existing orders unchanged."""
    data = Dataset(spark, data_dir)
    return ledger.insert_new(data["order_ledger"], data["order_batches"])


def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with matched orders updated, ignoring unmatched incoming orders."""
    data = Dataset(spark, data_dir)
    return ledger.update_matched(data["order_ledger"], data["order_batches"])


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming orders into the stored ledger and return the result."""
    sandbox = Sandbox(spark, data_dir)
    return read_orders(
        merge_orders(spark, sandbox.at.ledger, sandbox.data["order_batches"])
    )


def merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply inserts, updates and deletes in a single commit and return the stored ledger."""
    sandbox = Sandbox(spark, data_dir)
    batches = sandbox.data["order_batches"]
    deletes = sandbox.data["order_deletes"]
    return read_orders(merge_orders(spark, sandbox.at.ledger, batches, deletes))


def ledger_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches, atomically commit the ledger to one new folder and return it."""
    sandbox = Sandbox(spark, data_dir)
    merged = ledger.upsert(sandbox.data["order_ledger"], sandbox.data["order_batches"])
    return read_orders(
        init_ledger(spark, sandbox.at.ledger, merged.select(*LEDGER_COLUMNS))
    )


def ledger_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Write all batches to the journal and return the point-in-time ledger at ``as_of``."""
    sandbox = Sandbox(spark, data_dir)
    journal.init_journal(
        spark, sandbox.at.journal, sandbox.data.location("order_ledger")
    )
    journal.record_batches(spark, sandbox.at.journal, sandbox.data["order_batches"])
    return journal.ledger_as_of(spark, sandbox.at.journal, as_of)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the ledger and registry to a SQL database and read back per-order receipt stats.

    ``database`` defaults to an embedded database, which only a local session can access.
    """
    data = Dataset(spark, data_dir)
    database = database or Database.embedded(
        spark, new_scratch_folder(spark, "database")
    )
    registry_change = migration.registry_change(data["receipt_registry"])
    database.apply(
        spark, migration.orders_change(data["order_ledger"]), registry_change
    )

    order_columns = [*schemas.RECEIPT_WORK.names, "updated_at", "payment_amount"]
    registry_stats = (
        database.read_published(spark, REGISTRY_TABLE, [ORDER_KEY, "added_at"])
        .groupBy(ORDER_KEY)
        .agg(
            count("*").alias("registry_rows"), F.max("added_at").alias("last_added_at")
        )
    )
    orders = database.read_published(spark, LEDGER_TABLE, order_columns)
    return orders.join(registry_stats, ORDER_KEY, "left").fillna({"registry_rows": 0})


def sync_live_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Merge batches into a SQL database in place and return its orders with per-customer counts.

    ``database`` must already contain the exported tables. If omitted, an embedded database is
    seeded from the ledger.
    """
    data = Dataset(spark, data_dir)
    if database is None:
        database = Database.embedded(spark, new_scratch_folder(spark, "database"))
        summary_change = migration.summary_change(
            customers.summarize(data["order_ledger"])
        )
        database.apply(
            spark, migration.orders_change(data["order_ledger"]), summary_change
        )
    actions = migration.sync_database(spark, database, data["order_batches"])

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct(CUSTOMER_KEY).alias("customer")
    count_columns = ["completed_orders", "total_orders"]
    summary = database.read_published(
        spark, SUMMARY_TABLE, [CUSTOMER_KEY, *count_columns]
    )
    orders = database.read_published(spark, LEDGER_TABLE, LEDGER_COLUMNS).select(
        "*", join_key
    )
    labeled_orders = orders.join(actions, ORDER_KEY, "left").fillna({"action": "kept"})
    hot_keys = HotKeys.find(orders, "customer")
    return salted_join(
        labeled_orders, summary.select(join_key, *count_columns), ["customer"], hot_keys
    ).drop("customer")


def payment_method_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger orders that match each configured request's payment method filter."""
    data = Dataset(spark, data_dir)
    return paging.select_orders(data["api_requests"], data["order_ledger"]).select(
        "request_id",
        ORDER_KEY,
        "payment_method_id",
        "status",
        "customer_code",
        "created_at",
        "payment_amount",
    )


def latest_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest page of ledger orders with IDs below each configured request's cursor."""
    data = Dataset(spark, data_dir)
    return paging.get_latest_pages(data["api_requests"], data["order_ledger"]).select(
        "request_id",
        "page_pos",
        ORDER_KEY,
        "transaction_id",
        "status",
        "customer_code",
        "payment_method_id",
        "payment_amount",
    )


def backfill_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the cursor-paginated requests needed to backfill each payment method's full history."""
    return paging.plan_pages(Dataset(spark, data_dir)["order_ledger"])


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the status history that the ledger overwrites, as validity periods per order."""
    data = Dataset(spark, data_dir)
    return history.build_status_periods(data["order_batches"], data["order_ledger"])


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find writes in which an older version of an order overwrote a newer one."""
    data = Dataset(spark, data_dir)
    return history.stale_overwrites(data["order_batches"], data["order_ledger"])


def field_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often incoming updates populate, modify or null out each ledger column."""
    data = Dataset(spark, data_dir)
    return history.count_field_changes(data["order_batches"], data["order_ledger"])


def shared_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions associated with more than one order key."""
    return reports.shared_transactions(Dataset(spark, data_dir)["order_ledger"])


def partner_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ledger totals by partner and payment method after upserting all batches."""
    data = Dataset(spark, data_dir)
    return reports.daily_settlement(
        ledger.upsert(data["order_ledger"], data["order_batches"])
    )
