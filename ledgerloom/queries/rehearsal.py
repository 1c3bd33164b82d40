"""Temporary pipeline environment seeded from the tables in a data folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.receipts import rebase_path
from ledgerloom.plans.collector import ReceiptCollector, start_receipts
from ledgerloom.plans.layout import Layout
from ledgerloom.plans.ledger import init_ledger
from ledgerloom.plans.summary import init_summary
from ledgerloom.scratch import new_scratch_folder
from ledgerloom.sources.dataset import RECEIPT_BASE, Dataset
from ledgerloom.sources.documents import unpack_receipt_folder
from ledgerloom.sources.landing import land_snapshots

# Sandbox jobs register receipts with this fixed timestamp so that results are reproducible.
RUN_TIME = datetime(2025, 8, 1)


class Sandbox:
    """Pipeline environment in a scratch folder that references the dataset's ledger in place."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.at = Layout.below(spark, new_scratch_folder(spark, "rehearsal"))
        init_ledger(spark, self.at.ledger, self.data.location("order_ledger"))

    def restore_landing(self) -> None:
        """Restore the archived snapshots to the landing folder."""
        land_snapshots(self.data.snapshots(), self.at.landing)

    def restore_summary(self) -> None:
        """Restore the exported customer summary, even if it is stale."""
        summary_location = self.data.location("customer_stats")
        init_summary(self.spark, self.at.ledger, self.at.summary, summary_location)

    def restore_receipts(self, *, with_failure_set: bool = True) -> None:
        """Restore the exported registry and, if ``with_failure_set`` is true, the failure set."""
        registry = self.data.location("receipt_registry")
        failure_set = (
            self.data.location("failed_downloads") if with_failure_set else None
        )
        start_receipts(self.spark, self.at.receipts, registry, failure_set)

    def restore_receipt_files(self) -> None:
        """Restore the exported receipts to the receipt folder as is, including corrupt files."""
        unpack_receipt_folder(
            self.data["receipt_files"], self.at.receipt_files, RECEIPT_BASE
        )

    def collector(self, *, with_failure_set: bool = True) -> ReceiptCollector:
        """Restore the registry and return a collector that replays the recorded responses."""
        self.restore_receipts(with_failure_set=with_failure_set)
        return self.at.collector(self.spark, self.data.document_hosts())

    def with_exported_paths(self, df: DataFrame) -> DataFrame:
        """Rebase ``receipt_path`` from the scratch folder onto the dataset's receipt base path."""
        path = rebase_path(
            col("receipt_path"), str(self.at.receipt_files), RECEIPT_BASE
        )
        return df.withColumn("receipt_path", path)
