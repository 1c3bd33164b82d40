"""Queries that collect receipts and audit the registry, receipt folder and download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.receipts import (
    get_url_extension,
    receipt_folder,
    receipt_path,
)
from ledgerloom.operators import failures, receipt_audit, receipts
from ledgerloom.plans import audits, collector, importer, refiling, repair
from ledgerloom.plans.accounting import run_accounting
from ledgerloom.queries.rehearsal import RUN_TIME, Sandbox
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.sources.dataset import RECEIPT_BASE, Dataset
from ledgerloom.sources.documents import read_receipt_folder, read_registered_receipts


def pending_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no registered receipt."""
    data = Dataset(spark, data_dir)
    return receipts.get_pending_orders(data["order_ledger"], data["receipt_registry"])


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose download previously failed, with their current document URL."""
    data = Dataset(spark, data_dir)
    return receipts.get_retry_candidates(data["order_ledger"], data["failed_downloads"])


def receipt_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file extension from each order's document URL."""
    extension = get_url_extension(col("document_url")).alias("extension")
    return Dataset(spark, data_dir)["order_ledger"].select(ORDER_KEY, extension)


def receipt_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target folder and file path for each pending order's receipt."""
    return pending_receipts(spark, data_dir).select(
        ORDER_KEY,
        receipt_folder(RECEIPT_BASE).alias("folder"),
        receipt_path(RECEIPT_BASE).alias("receipt_path"),
    )


def receipt_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download and store the document of every pending order, and report each outcome."""
    sandbox = Sandbox(spark, data_dir)
    pending_orders = pending_receipts(spark, data_dir)
    hosts = sandbox.data.document_hosts()
    result = collector.download_documents(
        spark, pending_orders, hosts, sandbox.at.receipts
    )
    downloads = result.read(collector.DOWNLOADS)
    return downloads.select(
        ORDER_KEY, "outcome", "http_status", "size_bytes", "md5_hash"
    )


def collect_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one collector cycle and return the full registry."""
    sandbox = Sandbox(spark, data_dir)
    return sandbox.with_exported_paths(
        sandbox.collector().run_cycle(RUN_TIME).read(collector.REGISTRY)
    )


def receipt_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back the files written by one collector cycle and return their path, size and MD5."""
    sandbox = Sandbox(spark, data_dir)
    attempts = sandbox.collector().run_cycle(RUN_TIME).read(collector.ATTEMPTS)
    files = read_registered_receipts(attempts, sandbox.at.receipt_files)
    return sandbox.with_exported_paths(receipt_audit.fingerprints(files))


def receipt_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the rows that one collector cycle appends to the stored registry."""
    sandbox = Sandbox(spark, data_dir)
    registry = sandbox.collector().run_cycle(RUN_TIME).read(collector.REGISTRY)
    is_new = col("receipt_path").startswith(f"{sandbox.at.receipt_files}/")
    return sandbox.with_exported_paths(registry.filter(is_new))


def resume_receipt_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the collector after a crash that lost its failure set, and list the receipt files."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipt_files()
    attempts = (
        sandbox.collector(with_failure_set=False)
        .run_cycle(RUN_TIME)
        .read(collector.ATTEMPTS)
    )
    written = sandbox.with_exported_paths(attempts.filter("outcome = 'ok'"))
    files = sandbox.with_exported_paths(
        read_receipt_folder(spark, sandbox.at.receipt_files)
    )
    return receipt_audit.classify_files_after_repair(
        files, sandbox.data["receipt_files"], written
    )


def refile_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the receipts of orders whose customer changed, and report each file's outcome."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipts()
    sandbox.restore_receipt_files()
    orders = sandbox.data["order_ledger"]
    layout = sandbox.at
    return refiling.refile_receipts(
        spark, orders, layout.receipts, layout.receipt_files, RECEIPT_BASE
    )


def run_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the importer and one collector cycle, and return all logged failures."""
    sandbox = Sandbox(spark, data_dir)
    polls = importer.get_scheduled_polls(
        sandbox.data["api_polls"], sandbox.data["api_requests"]
    )
    layout = sandbox.at
    importer.sync_orders(
        spark,
        polls,
        sandbox.data.order_api(),
        layout.landing,
        layout.poll_log,
        layout.ledger,
    )
    sandbox.collector().run_cycle(RUN_TIME)
    return audits.error_log(spark, layout)


def receipt_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the receipt backlog over all recorded cycles and report progress per cycle."""
    sandbox = Sandbox(spark, data_dir)
    cycles = sandbox.data["receipt_responses"].select("cycle_no").distinct()
    attempts = sandbox.collector().run_cycles(cycles, RUN_TIME).read(collector.ATTEMPTS)
    orphaned_failures = sandbox.data["failed_downloads"].join(
        sandbox.data["order_ledger"], ORDER_KEY, "left_anti"
    )
    return failures.summarize_cycle_progress(
        cycles, attempts, never_tried=orphaned_failures
    )


def order_accounting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots, refresh the summary and collect receipts; report the result per customer."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_landing()
    sandbox.restore_receipts(with_failure_set=False)
    return run_accounting(spark, sandbox.at, sandbox.data.document_hosts(), RUN_TIME)


def failure_set_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored failure set (orders to retry) from the download log."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipts()
    return collector.update_failure_set(
        spark, sandbox.at.receipts, sandbox.data["download_attempts"]
    )


def failure_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each download attempt as a success, first failure, repeat failure or recovery."""
    attempts = Dataset(spark, data_dir)["download_attempts"].select(
        ORDER_KEY, "attempt", "ok"
    )
    return failures.label_attempts(attempts).drop("ok")


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each order's consecutive download failures into episodes, with any recovery time."""
    return failures.find_failure_episodes(Dataset(spark, data_dir)["download_attempts"])


def registry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored registry to one row per order."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_receipts()
    return collector.deduplicate_registry(spark, sandbox.at.receipts)


def receipt_checksums(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Verify the checksums of receipts in ``folder`` or the exported table against the registry."""
    data = Dataset(spark, data_dir)
    files = read_receipt_folder(spark, folder) if folder else data["receipt_files"]
    return receipt_audit.reconcile_receipts(files, data["receipt_registry"])


def repair_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download missing or corrupt receipts and restore those matching their registered hash."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    damaged_receipts = receipt_audit.damaged_receipts(
        data["receipt_files"], data["receipt_registry"], data["order_ledger"]
    )
    hosts = data.document_hosts()
    return repair.repair_receipts(
        damaged_receipts, sandbox.at.receipt_files, hosts, RECEIPT_BASE
    )


def misfiled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered receipts whose order was deleted or now maps to a different path."""
    data = Dataset(spark, data_dir)
    return receipt_audit.find_misplaced_receipts(
        data["receipt_registry"], data["order_ledger"], RECEIPT_BASE
    )


def duplicate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents registered as the receipt for multiple orders."""
    return receipt_audit.find_shared_documents(
        Dataset(spark, data_dir)["receipt_registry"]
    )


def receipt_content_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize receipt files by extension and detected format to identify saved error pages."""
    return receipt_audit.summarize_file_formats(
        Dataset(spark, data_dir)["receipt_files"]
    )


def customer_receipt_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's orders by receipt status: registered, failing or waiting."""
    data = Dataset(spark, data_dir)
    return receipts.summarize_coverage(
        data["order_ledger"], data["receipt_registry"], data["failed_downloads"]
    )
