"""Queries that build, refresh and reconcile the customer summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, percentile_approx, when

from ledgerloom.operators import aliases, customers
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.ledger import matched_orders, new_orders
from ledgerloom.plans import summary
from ledgerloom.plans.ledger import delete_orders, load_batches, merge_orders
from ledgerloom.plans.summary import CUSTOMERS
from ledgerloom.queries.rehearsal import Sandbox
from ledgerloom.schemas import CUSTOMER_KEY, SUMMARY
from ledgerloom.scratch import materialize
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.store import WRITTEN_IN

CATCH_UP_SINCE = datetime(2025, 6, 1)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer summary: order counts, latest timestamps and payment stats."""
    sandbox = Sandbox(spark, data_dir)
    return summary.build_summary(spark, sandbox.at.ledger, sandbox.at.summary).read(
        CUSTOMERS
    )


def maintain_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary once, then refresh it after orders are inserted, updated and deleted."""
    sandbox = Sandbox(spark, data_dir)
    summary.build_summary(spark, sandbox.at.ledger, sandbox.at.summary)
    merge_orders(
        spark,
        sandbox.at.ledger,
        sandbox.data["order_batches"],
        sandbox.data["order_deletes"],
    )
    return summary.refresh_summary(spark, sandbox.at.ledger, sandbox.at.summary).read(
        CUSTOMERS
    )


def refresh_on_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new orders and return the summary with their customers recomputed."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_summary()
    inserts = new_orders(sandbox.data["order_ledger"], sandbox.data["order_batches"])
    merge_orders(spark, sandbox.at.ledger, materialize(inserts, "inserts"))
    return _refresh_and_read_summary(sandbox)


def refresh_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update existing orders and return the summary with their old and new customers recomputed."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_summary()
    updates = matched_orders(
        sandbox.data["order_ledger"], sandbox.data["order_batches"]
    )
    merge_orders(spark, sandbox.at.ledger, materialize(updates, "updates"))
    return _refresh_and_read_summary(sandbox)


def refresh_on_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orders and return the refreshed summary. Customers with no orders are removed."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_summary()
    delete_orders(spark, sandbox.at.ledger, sandbox.data["order_deletes"])
    return _refresh_and_read_summary(sandbox)


def upsert_customers(
    spark: SparkSession, data_dir: str, since: datetime = CATCH_UP_SINCE
) -> DataFrame:
    """Upsert customers with an order updated at or after ``since`` and return the summary."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_summary()
    version = summary.refresh_active_customers(
        spark, sandbox.at.ledger, sandbox.at.summary, since
    )
    existing_keys = sandbox.data["customer_stats"].select(
        CUSTOMER_KEY, lit(True).alias("was_stored")
    )
    action = (
        when(isnull(WRITTEN_IN), "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    joined = join_null_safe(
        version.read(CUSTOMERS, WRITTEN_IN), existing_keys, [CUSTOMER_KEY], "left"
    )
    return joined.select(*SUMMARY.names, action.alias("action"))


def resume_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the ledger and summary commits, then resume and reconcile.

    The first run loads the first half of the batches and stops before refreshing the summary. The
    second receives all batches and relies only on persisted state. Customer metrics come from the
    stored summary and ``ledger_orders`` from the stored ledger, so the two order counts must match.
    """
    sandbox = Sandbox(spark, data_dir)
    batches = sandbox.data["order_batches"]
    locations = sandbox.at
    summary.build_summary(spark, locations.ledger, locations.summary)
    median_batch_id = batches.agg(percentile_approx("batch_id", 0.5, 100)).first()[0]
    load_batches(
        spark, locations.ledger, batches.filter(col("batch_id") <= median_batch_id)
    )

    summary.load_and_summarize(spark, locations.ledger, locations.summary, batches)

    orders, stored_summary = summary.read_ledger_and_summary(
        spark, locations.ledger, locations.summary
    )
    order_counts = orders.groupBy(CUSTOMER_KEY).agg(count("*").alias("ledger_orders"))
    return join_null_safe(stored_summary, order_counts, [CUSTOMER_KEY], "full").fillna(
        {"ledger_orders": 0}
    )


def customer_summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose stored summary does not match the ledger."""
    dataset = Dataset(spark, data_dir)
    return customers.drift(dataset["customer_stats"], dataset["order_ledger"])


def linked_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer codes linked by reassigned orders. Each group may be a single customer."""
    dataset = Dataset(spark, data_dir)
    return aliases.find_linked_codes(
        dataset["order_ledger"], dataset["order_batches"], dataset["receipt_registry"]
    )


def _refresh_and_read_summary(sandbox: Sandbox) -> DataFrame:
    """Refresh and return the summary, flagging the rows written by the refresh."""
    version = summary.refresh_summary(
        sandbox.spark, sandbox.at.ledger, sandbox.at.summary
    )
    is_refreshed = col(WRITTEN_IN).eqNullSafe(version.number).alias("refreshed")
    return version.read(CUSTOMERS, WRITTEN_IN).select(*SUMMARY.names, is_refreshed)
