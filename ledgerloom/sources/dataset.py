"""Reader for a directory of exported tables and recorded traffic, one ``<table>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.order_api import OrderApi
from ledgerloom.sources.recordings import recorded_api, recorded_hosts
from ledgerloom.sources.transport import Transport

TABLES = {
    "api_polls": schemas.RECORDED_POLLS,
    "api_requests": schemas.REQUESTS,
    "customer_stats": schemas.SUMMARY,
    "download_attempts": schemas.DOWNLOAD_LOG,
    "failed_downloads": schemas.FAILURE_SET,
    "order_batches": schemas.BATCHES,
    "order_deletes": schemas.DELETES,
    "order_ledger": schemas.LEDGER,
    "order_snapshots": schemas.SNAPSHOTS,
    "receipt_files": schemas.RECEIPT_FILES,
    "receipt_registry": schemas.REGISTRY,
    "receipt_responses": schemas.RECORDED_DOCUMENTS,
}

# By default, Spark's file stream source ignores files over a week older than the latest file.
UNLIMITED_FILE_AGE = "36500d"

# Base directory of the receipt paths in these tables.
RECEIPT_BASE = "/data/receipts"


class Dataset:
    """Read-only access to the tables in a data directory, using their declared schemas."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._folder = Folder.at(spark, location)

    def location(self, table: str) -> Folder:
        """Return the location of the table's Parquet file or folder."""
        return self._folder / f"{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(self.location(table).uri)

    def snapshots(self) -> DataFrame:
        """Read ``order_snapshots`` with enough partitions to parse it in parallel.

        JSON compresses so well that a single input split can hold enough work for many cores. The
        table is repartitioned only if it has fewer partitions than cores, so large tables are not
        shuffled.
        """
        df = self["order_snapshots"]
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= cores:
            return df
        return df.repartition(cores, "snapshot_id")

    def order_api(self) -> OrderApi:
        """Return an order API that replays the responses recorded in ``api_polls``."""
        return recorded_api(self["api_polls"])

    def document_hosts(self) -> Transport:
        """Return a transport that replays the downloads recorded in ``receipt_responses``."""
        return recorded_hosts(self["receipt_responses"], self["order_ledger"])

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(TABLES[table]).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Use a glob pattern so the location can be either a single file or a folder.
        return reader.parquet(f"{self._folder.uri}/{{{table}.parquet}}")
