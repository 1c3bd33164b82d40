"""Read-only audit reports that are safe to run concurrently with the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import customers, failures, receipt_audit, receipts, reports
from ledgerloom.plans.layout import Layout
from ledgerloom.plans.summary import read_ledger_and_summary
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.sources.documents import read_receipt_folder, read_registered_receipts


def settlement(spark: SparkSession, at: Layout) -> DataFrame:
    """Aggregate orders and completed payments by day, partner and payment method."""
    return reports.daily_settlement(at.read(spark, "orders"))


def shared_transactions(spark: SparkSession, at: Layout) -> DataFrame:
    """Return transactions recorded under multiple order keys."""
    return reports.shared_transactions(at.read(spark, "orders"))


def summary_drift(spark: SparkSession, at: Layout) -> DataFrame:
    """Return customers whose summary does not match the ledger it was built from."""
    orders_df, summary_df = read_ledger_and_summary(spark, at.ledger, at.summary)
    return customers.drift(summary_df, orders_df)


def receipt_coverage(spark: SparkSession, at: Layout) -> DataFrame:
    """Count each customer's orders with collected, failing and pending receipts."""
    return receipts.summarize_coverage(
        *(at.read(spark, name) for name in ("orders", "registry", "failures"))
    )


def receipt_checksums(spark: SparkSession, at: Layout) -> DataFrame:
    """Return the reconciliation status of every file in the receipt folder and every registry path."""
    files_df = read_receipt_folder(spark, at.receipt_files)
    return receipt_audit.reconcile_receipts(files_df, at.read(spark, "registry"))


def damaged_receipts(spark: SparkSession, at: Layout) -> DataFrame:
    """Return orders whose registered receipt is missing, unreadable or modified."""
    registry_df = at.read(spark, "registry")
    orders_df = at.read(spark, "orders")
    files_df = read_registered_receipts(registry_df, at.receipt_files)
    return receipt_audit.damaged_receipts(files_df, registry_df, orders_df)


def misfiled_receipts(spark: SparkSession, at: Layout) -> DataFrame:
    """Return receipts whose order now maps to another path, has a new URL or has been deleted."""
    registry_df = at.read(spark, "registry")
    orders_df = at.read(spark, "orders")
    return receipt_audit.find_misplaced_receipts(
        registry_df, orders_df, str(at.receipt_files)
    )


def duplicate_receipts(spark: SparkSession, at: Layout) -> DataFrame:
    """Return documents registered as the receipt for multiple orders."""
    return receipt_audit.find_shared_documents(at.read(spark, "registry"))


def failure_episodes(spark: SparkSession, at: Layout) -> DataFrame:
    """Group the collector's consecutive failed attempts into failure episodes."""
    attempts_df = at.read(spark, "attempts").selectExpr(
        ORDER_KEY,
        "cycle_no AS attempt",
        "attempted_at",
        "outcome = 'ok' AS ok",
        "nullif(outcome, 'ok') AS error",
    )
    return failures.find_failure_episodes(attempts_df)


def error_log(spark: SparkSession, at: Layout) -> DataFrame:
    """Return all login, request, load and first-time download failures with cause and message."""
    status_template = "IF(outcome = 'http_error', {}, NULL) AS http_status"
    poll_errors_df = (
        at.read(spark, "polls")
        .filter("outcome <> 'landed'")
        .selectExpr(
            "'import' AS stage",
            "string(poll_id) AS subject",
            "outcome AS cause",
            status_template.format("final_status"),
            "error AS message",
        )
    )
    load_errors_df = at.read(spark, "quarantine").selectExpr(
        "'import'",
        "string(snapshot_id)",
        "reason",
        "NULL",
        "concat_ws(' at position ', 'snapshot rejected: ' || reason, string(first_bad_pos))",
    )
    download_errors_df = (
        at.read(spark, "attempts")
        .filter("label = 'first_failure'")
        .selectExpr(
            "'download'",
            ORDER_KEY,
            "outcome",
            status_template.format("http_status"),
            "error",
        )
    )
    return poll_errors_df.union(load_errors_df).union(download_errors_df)


REPORTS = {
    report.__name__: report
    for report in (
        settlement,
        shared_transactions,
        summary_drift,
        receipt_coverage,
        receipt_checksums,
        damaged_receipts,
        misfiled_receipts,
        duplicate_receipts,
        failure_episodes,
        error_log,
    )
}
