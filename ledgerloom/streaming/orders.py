"""Streaming jobs that poll the API and keep the ledger and the customer summary up to date."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans import importer
from ledgerloom.plans.ledger import ensure_bucketed, merge_orders
from ledgerloom.plans.summary import refresh_summary
from ledgerloom.sources.folder import Location
from ledgerloom.sources.order_api import OrderApi
from ledgerloom.sources.store import Store
from ledgerloom.streaming.runner import (
    EVERY_20_SECONDS,
    Trigger,
    start_stream,
    create_tick_stream,
)

TRIGGERS_PER_SWEEP = 30


def start_poller(
    requests: DataFrame,
    api: OrderApi,
    landing: Location,
    poll_log: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
    schedule: DataFrame | None = None,
) -> StreamingQuery:
    """Send all requests on every trigger, or only the polls in the ``schedule`` stream if given."""
    spark = requests.sparkSession

    def poll(schedule_batch: DataFrame) -> None:
        if schedule is None:
            polls = importer.assign_poll_ids(requests)
        else:
            polls = importer.get_scheduled_polls(schedule_batch, requests)
        importer.poll_api(spark, polls, api, landing, poll_log)

    return start_stream(
        create_tick_stream(spark) if schedule is None else schedule,
        poll,
        checkpoint,
        trigger,
    )


def start_loader(
    spark: SparkSession,
    landing: Location,
    ledger_location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
    poll_log: Location | None = None,
) -> StreamingQuery:
    """Run the batch loader on every trigger, loading each new snapshot exactly once.

    Executors list the folder, and the ledger tracks what has been loaded. With a ``poll_log``, most
    triggers load only the files it references, and a periodic full scan picks up any others.
    """
    trigger_counter = count()

    def load(_tick: DataFrame) -> None:
        ensure_bucketed(spark, ledger_location)
        if poll_log and next(trigger_counter) % TRIGGERS_PER_SWEEP:
            importer.load_polled(spark, poll_log, landing, ledger_location)
        else:
            importer.load_landing(spark, landing, ledger_location)

    return start_stream(create_tick_stream(spark), load, checkpoint, trigger)


def start_ledger_and_summary_sync(
    batches: DataFrame,
    ledger_location: Location,
    summary_location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Merge each micro-batch of orders into the ledger and refresh affected customers' summaries.

    A streaming aggregation over the feed is unsuitable because it would double-count resent orders.
    """
    spark = batches.sparkSession
    ensure_bucketed(spark, ledger_location)
    refresh_summary(spark, ledger_location, summary_location)

    def process_batch(batch: DataFrame) -> None:
        merge_orders(spark, ledger_location, batch)
        ensure_bucketed(spark, ledger_location)
        refresh_summary(spark, ledger_location, summary_location)

    return start_stream(batches, process_batch, checkpoint, trigger)


def start_summary_refresh(
    spark: SparkSession,
    ledger_location: Location,
    summary_location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Refresh the summary whenever any job commits to the ledger."""
    commits = Store(spark, ledger_location).commits
    commits.create()
    return start_stream(
        spark.readStream.text(commits.uri, wholetext=True),
        lambda _: refresh_summary(spark, ledger_location, summary_location),
        checkpoint,
        trigger,
    )
