"""Helpers for starting streaming queries that run a job on each micro-batch.

Spark may replay a micro-batch after a crash. Replays are safe because every job used here relies on
its own persisted state to stay idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.session import preferring
from ledgerloom.sources.folder import Folder, Location

# Keyword arguments for ``DataStreamWriter.trigger`` that control when micro-batches run.
Trigger = Mapping[str, str | bool]

EVERY_20_SECONDS: Trigger = {"processingTime": "20 seconds"}
AVAILABLE_NOW: Trigger = {"availableNow": True}

_POLL_INTERVAL_SECONDS = 0.05

# State can grow as large as the ledger, so store it in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    job: Callable[[DataFrame], object],
    checkpoint: Location,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query that runs ``job`` on every micro-batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        job(batch_df)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", Folder.at(stream_df.sparkSession, checkpoint).uri)
        .trigger(**trigger)
        .start()
    )


def start_aggregate(
    aggregate_df: DataFrame,
    job: Callable[[DataFrame], object],
    checkpoint: Location,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming aggregation that runs ``job`` on the rows updated by each micro-batch.

    Spark can't adapt the number of state partitions, so default to one per core unless configured.
    """
    spark = aggregate_df.sparkSession
    partition_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with preferring(spark, _ROCKSDB_STATE_SETTINGS | partition_settings):
        return start_stream(aggregate_df, job, checkpoint, trigger)


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one row per trigger, for jobs that must run even without new data."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def await_full_micro_batch(query: StreamingQuery) -> None:
    """Block until a query on :func:`create_tick_stream` runs a full new micro-batch or stops."""

    def get_last_batch_id() -> int:
        progress = query.lastProgress
        return progress.batchId if progress else -1

    while get_last_batch_id() < 0 and not query.awaitTermination(
        _POLL_INTERVAL_SECONDS
    ):
        pass
    # The next batch may already be in progress, so wait for the one after it.
    target_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_id and not query.awaitTermination(
        _POLL_INTERVAL_SECONDS
    ):
        pass
