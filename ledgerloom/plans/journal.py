"""Append-only journal of order batches for point-in-time reads of the ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.orders import timestamp_ntz_literal
from ledgerloom.operators.ledger import upsert, exclude_batches
from ledgerloom.schemas import BATCHES, LEDGER, LONG, TIMESTAMP_NTZ, build_schema
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import Rows, Store, Table, Version

INITIAL_LEDGER = Table("opening_ledger", LEDGER)
WRITES = Table("writes", BATCHES)
BATCH_TIMES = Table(
    "batch_times",
    build_schema(batch_id=LONG, opened_at=TIMESTAMP_NTZ, committed_at=TIMESTAMP_NTZ),
)


def init_journal(
    spark: SparkSession, location: Location, initial_ledger: Rows
) -> Version:
    """Initialize the journal with the ledger state before the first batch."""
    return (
        Store(spark, location).latest().commit(replace={INITIAL_LEDGER: initial_ledger})
    )


def record_batches(
    spark: SparkSession, location: Location, batches_df: DataFrame
) -> Version:
    """Append complete batches not yet in the journal. Each commits at its latest ``received_at``."""
    journal = Store(spark, location).latest()
    new_batches_df = exclude_batches(batches_df, journal.read(BATCH_TIMES))
    batch_times_df = new_batches_df.groupBy("batch_id").agg(
        F.min("received_at").alias("opened_at"),
        F.max("received_at").alias("committed_at"),
    )
    return journal.commit(add={WRITES: new_batches_df, BATCH_TIMES: batch_times_df})


def ledger_as_of(spark: SparkSession, location: Location, as_of: datetime) -> DataFrame:
    """Rebuild the ledger from batches committed by ``as_of``, with each row's ``source_batch_id``.

    The timestamp filter is pushed down to the Parquet scan. Excluding partial batches only requires
    a join against the few that were still open at ``as_of``.
    """
    journal = Store(spark, location).latest()
    as_of_ts = timestamp_ntz_literal(as_of)
    open_batches_df = journal.read(BATCH_TIMES).filter(
        (col("opened_at") <= as_of_ts) & (col("committed_at") > as_of_ts)
    )
    received_df = journal.read(WRITES).filter(col("received_at") <= as_of_ts)
    committed_df = exclude_batches(received_df, open_batches_df)
    ledger_df = upsert(journal.read(INITIAL_LEDGER), committed_df)
    return ledger_df.withColumnRenamed("batch_id", "source_batch_id")
