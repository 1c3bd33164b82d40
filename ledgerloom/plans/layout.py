"""Storage layout and table maintenance for a deployment."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.collector import ATTEMPTS, FAILURES, REGISTRY, ReceiptCollector
from ledgerloom.plans.importer import (
    BAD_RECORDS,
    LOADS,
    POLLS,
    QUARANTINE,
    UNRECOGNIZED_FILES,
)
from ledgerloom.plans.ledger import ORDERS
from ledgerloom.plans.summary import CUSTOMERS
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.store import Store
from ledgerloom.sources.transport import HTTP, Transport

# Maps each table name to its Layout field and table definition.
STORED_TABLES = {
    table.name: (field_name, table)
    for field_name, tables in (
        ("poll_log", [POLLS]),
        ("ledger", [ORDERS, LOADS, QUARANTINE, BAD_RECORDS, UNRECOGNIZED_FILES]),
        ("summary", [CUSTOMERS]),
        ("receipts", [REGISTRY, FAILURES, ATTEMPTS]),
    )
    for table in tables
}


@dataclass(frozen=True)
class Layout:
    """Storage locations for one deployment."""

    landing: Folder
    poll_log: Folder
    ledger: Folder
    journal: Folder
    summary: Folder
    receipts: Folder
    receipt_files: Folder
    reports: Folder
    checkpoints: Folder

    @classmethod
    def below(cls, spark: SparkSession, root: Location) -> Layout:
        """Build a layout where each location is a subfolder of ``root`` named after its field."""
        folder = Folder.at(spark, root)
        return cls(*(folder / field.name for field in fields(cls)))

    def read(
        self, spark: SparkSession, table_name: str, version: int | None = None
    ) -> DataFrame:
        """Read a table from ``STORED_TABLES`` at the given ``version``, or the latest by default."""
        field_name, table = STORED_TABLES[table_name]
        store = Store(spark, getattr(self, field_name))
        return (store.latest() if version is None else store.version(version)).read(
            table
        )

    def collector(
        self,
        spark: SparkSession,
        transport: Transport = HTTP,
        num_tasks: int | None = None,
    ) -> ReceiptCollector:
        """Create a receipt collector for this layout."""
        return ReceiptCollector(
            spark, self.ledger, self.receipts, self.receipt_files, transport, num_tasks
        )


def compact_tables(
    spark: SparkSession, layout: Layout, buckets: int | None = None
) -> None:
    """Compact the tables that accumulate changes. Do not run concurrently with other writers.

    If ``buckets`` is set, orders are bucketed by key. Later compactions preserve the bucketing.
    """
    ledger = Store(spark, layout.ledger).latest()
    buckets = buckets or ledger.buckets(ORDERS)
    ledger = ledger.bucket(ORDERS, buckets) if buckets else ledger.compact(ORDERS)
    ledger.compact(LOADS)
    Store(spark, layout.summary).latest().compact(CUSTOMERS)
    Store(spark, layout.receipts).latest().compact(FAILURES)
