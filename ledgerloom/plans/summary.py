"""Build and incrementally refresh the customer summary table.

Each summary version records its source ledger version, and a refresh applies the ledger changes
made since then. The same refresh therefore handles both normal writes and recovery from a crash
between the ledger and summary commits, and readers can always get a consistent pair of versions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from ledgerloom.operators import customers
from ledgerloom.plans.ledger import ORDERS, load_batches, read_orders
from ledgerloom.schemas import CUSTOMER_KEY, SUMMARY
from ledgerloom.scratch import temporary_table
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import REMOVED, Rows, Store, Table, Version

CUSTOMERS = Table("customers", SUMMARY, key=(CUSTOMER_KEY,), null_key=True)

_LEDGER_VERSION_KEY = "ledger_version"


def build_summary(
    spark: SparkSession, ledger_location: Location, summary_location: Location
) -> Version:
    """Aggregate the full ledger and overwrite any existing summary."""
    ledger = Store(spark, ledger_location).latest()
    if ledger.number == 0:
        raise FileNotFoundError(f"there is no ledger at {ledger_location}")
    return _rebuild_summary(Store(spark, summary_location).latest(), ledger)


def init_summary(
    spark: SparkSession,
    ledger_location: Location,
    summary_location: Location,
    rows: Rows,
) -> Version:
    """Initialize the summary from ``rows`` as is. Only later ledger changes will be applied."""
    progress = {_LEDGER_VERSION_KEY: Store(spark, ledger_location).latest().number}
    summary = Store(spark, summary_location).latest()
    return summary.commit(replace={CUSTOMERS: rows}, progress=progress)


def refresh_summary(
    spark: SparkSession, ledger_location: Location, summary_location: Location
) -> Version:
    """Recompute customers whose orders were inserted, updated or deleted since the last refresh.

    A reassigned order affects both its old and new customer. Customers with no orders are removed.
    """
    ledger = Store(spark, ledger_location).latest()
    summary = Store(spark, summary_location).latest()
    last_applied_version = summary.progress.get(_LEDGER_VERSION_KEY, 0)
    if last_applied_version == ledger.number:
        return summary
    changes = ledger.changes(ORDERS, last_applied_version)
    if changes is None:
        return _rebuild_summary(summary, ledger)

    previous_orders = read_orders(ledger.store.version(last_applied_version))
    upserts = changes.filter(~col(REMOVED))
    affected_keys = customers.affected_customers(previous_orders, changes, upserts)
    with temporary_table(affected_keys, "customers") as materialized_keys:
        recomputed = customers.resummarize(read_orders(ledger), materialized_keys)
        return summary.commit(
            add={CUSTOMERS: recomputed.withColumn(REMOVED, isnull("total_orders"))},
            progress={_LEDGER_VERSION_KEY: ledger.number},
        )


def refresh_active_customers(
    spark: SparkSession,
    ledger_location: Location,
    summary_location: Location,
    since: datetime,
) -> Version:
    """Upsert summary rows for customers with an order updated at or after ``since``."""
    orders = read_orders(Store(spark, ledger_location).latest())
    summary = Store(spark, summary_location).latest()
    return summary.commit(add={CUSTOMERS: customers.summarize_active(orders, since)})


def load_and_summarize(
    spark: SparkSession,
    ledger_location: Location,
    summary_location: Location,
    batches: DataFrame,
) -> Version:
    """Load unprocessed batches and refresh the summary. Safe to rerun after an interrupted run."""
    load_batches(spark, ledger_location, batches)
    return refresh_summary(spark, ledger_location, summary_location)


def read_ledger_and_summary(
    spark: SparkSession, ledger_location: Location, summary_location: Location
) -> tuple[DataFrame, DataFrame]:
    """Read the latest consistent ledger and summary, even between a writer's two commits."""
    summary = Store(spark, summary_location).latest()
    ledger = Store(spark, ledger_location).version(
        summary.progress.get(_LEDGER_VERSION_KEY, 0)
    )
    return read_orders(ledger), summary.read(CUSTOMERS)


def _rebuild_summary(summary: Version, ledger: Version) -> Version:
    return summary.commit(
        replace={CUSTOMERS: customers.summarize(read_orders(ledger))},
        progress={_LEDGER_VERSION_KEY: ledger.number},
    )
