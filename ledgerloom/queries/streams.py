"""Streaming queries that run until all input in a data directory has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.failures import summarize_order_progress
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.receipts import summarize_coverage
from ledgerloom.plans.collector import ATTEMPTS, FAILURES, REGISTRY
from ledgerloom.plans.ledger import read_ledger
from ledgerloom.plans.summary import read_ledger_and_summary
from ledgerloom.queries.rehearsal import Sandbox
from ledgerloom.schemas import CUSTOMER_KEY
from ledgerloom.sources.store import Store
from ledgerloom.streaming import events, health, orders, receipts
from ledgerloom.streaming.runner import AVAILABLE_NOW
from ledgerloom.streaming.service import OrderService

_BRISKLY = {"processingTime": "200 milliseconds"}


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after a streaming upsert of every snapshot in the landing folder."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_landing()
    orders.start_loader(
        spark,
        sandbox.at.landing,
        sandbox.at.ledger,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    return read_ledger(spark, sandbox.at.ledger)


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer summary, kept in sync with the ledger as order batches stream in."""
    sandbox = Sandbox(spark, data_dir)
    batches_df = sandbox.data.stream("order_batches")
    orders.start_ledger_and_summary_sync(
        batches_df,
        sandbox.at.ledger,
        sandbox.at.summary,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    _, summary_df = read_ledger_and_summary(
        spark, sandbox.at.ledger, sandbox.at.summary
    )
    return summary_df


def stream_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order feed's change log with old and new values, excluding no-op updates."""
    sandbox = Sandbox(spark, data_dir)
    batches_df = sandbox.data.stream("order_batches")
    events.start_change_log(
        batches_df,
        sandbox.data["order_ledger"],
        sandbox.at.reports,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    return events.ORDER_CHANGES.read(spark, sandbox.at.reports)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts emitted when an order's download starts failing or recovers."""
    sandbox = Sandbox(spark, data_dir)
    attempts_df = sandbox.data.stream("download_attempts")
    events.start_failure_alerts(
        attempts_df,
        sandbox.data["failed_downloads"],
        sandbox.at.reports,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    return events.FAILURE_ALERTS.read(spark, sandbox.at.reports)


def stream_receipt_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded collector cycles and return each pending or failing order's progress."""
    sandbox = Sandbox(spark, data_dir)
    collector = sandbox.collector()
    cycles_df = sandbox.data.stream("receipt_responses")
    receipts.start_collector(
        collector, sandbox.at.checkpoints, AVAILABLE_NOW, schedule=cycles_df
    ).awaitTermination()
    return sandbox.with_exported_paths(
        summarize_order_progress(collector.state().read(ATTEMPTS))
    )


def stream_receipt_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's receipt backlog, built from the order and registration streams."""
    sandbox = Sandbox(spark, data_dir)
    orders_df = sandbox.data.stream("order_ledger")
    registry_df = sandbox.data.stream("receipt_registry")
    receipts.start_backlog(
        orders_df,
        registry_df,
        sandbox.at.reports,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    return Store(spark, sandbox.at.reports).latest().read(receipts.BACKLOG)


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed polls, token renewals and records per request and day."""
    sandbox = Sandbox(spark, data_dir)
    health.start_health_monitor(
        sandbox.data.stream("api_polls"),
        sandbox.at.reports,
        sandbox.at.checkpoints,
        AVAILABLE_NOW,
    ).awaitTermination()
    return Store(spark, sandbox.at.reports).latest().read(health.API_HEALTH)


def continuous_order_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full service on recorded traffic and return customer summaries with receipt counts.

    The collector starts only after the other three streams have caught up. Otherwise, the recorded
    cycle that first sees a new order would depend on timing, making the result nondeterministic.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipts()
    dataset, paths = sandbox.data, sandbox.at
    api = dataset.order_api()
    transport = dataset.document_hosts()
    with OrderService(
        paths, dataset["api_requests"], api, transport, _BRISKLY
    ) as service:
        service.start_orders(
            schedule=dataset.stream("api_polls").select("poll_id", "request_id")
        )
        service.catch_up()
        service.start_receipts(schedule=dataset.stream("receipt_responses"))
        service.catch_up()

    ledger_df, summary_df = read_ledger_and_summary(spark, paths.ledger, paths.summary)
    state = Store(spark, paths.receipts).latest()
    coverage_df = summarize_coverage(
        ledger_df, state.read(REGISTRY), state.read(FAILURES)
    )
    counts_df = coverage_df.select(CUSTOMER_KEY, "with_receipt", "failing", "waiting")
    return join_null_safe(summary_df, counts_df, [CUSTOMER_KEY], "full")
