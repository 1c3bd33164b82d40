"""Queries that poll, land, validate and load the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length

from ledgerloom.operators import feed, feed_audit
from ledgerloom.plans import importer
from ledgerloom.plans.ledger import ORDERS, read_orders
from ledgerloom.queries.rehearsal import Sandbox
from ledgerloom.schemas import LEDGER_COLUMNS, LONG
from ledgerloom.scratch import materialize
from ledgerloom.sources.dataset import Dataset
from ledgerloom.sources.landing import list_landing, read_snapshots
from ledgerloom.sources.order_api import send_polls
from ledgerloom.sources.store import Store


def api_order_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from each successful order API poll without landing any files.

    The result is materialized immediately so that downstream actions do not resend the requests.
    """
    dataset = Dataset(spark, data_dir)
    polls = importer.get_scheduled_polls(dataset["api_polls"], dataset["api_requests"])
    responses = send_polls(polls, dataset.order_api())
    records = feed.explode_records(responses.select("poll_id", "request_id", "payload"))
    return materialize(
        records.select("poll_id", "request_id", "pos", "order_id"), "answers"
    )


def poll_order_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the API, refreshing the token as needed, land the responses and return each outcome."""
    sandbox = Sandbox(spark, data_dir)
    polls = importer.get_scheduled_polls(
        sandbox.data["api_polls"], sandbox.data["api_requests"]
    )
    poll_log = importer.poll_api(
        spark, polls, sandbox.data.order_api(), sandbox.at.landing, sandbox.at.poll_log
    )
    return poll_log.read(importer.POLLS).drop("error")


def sync_orders_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the API, land the responses, load the valid snapshots and return the ledger."""
    sandbox = Sandbox(spark, data_dir)
    polls = importer.get_scheduled_polls(
        sandbox.data["api_polls"], sandbox.data["api_requests"]
    )
    api = sandbox.data.order_api()
    locations = sandbox.at
    return read_orders(
        importer.sync_orders(
            spark, polls, api, locations.landing, locations.poll_log, locations.ledger
        )
    )


def snapshot_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot to the landing zone, read it back and return its size and MD5."""
    return _read_landed_snapshots(spark, data_dir).select(
        "snapshot_id",
        "request_id",
        octet_length("payload").cast(LONG).alias("payload_bytes"),
        md5("payload").alias("payload_md5"),
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed records with their array positions, flagging those without an order key."""
    return feed.classify_records(
        feed.explode_records(_read_landed_snapshots(spark, data_dir))
    )


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine snapshots that cannot be loaded and return the rejection reason for each."""
    sandbox = Sandbox(spark, data_dir)
    version = importer.quarantine_snapshots(
        spark, sandbox.data.snapshots(), sandbox.at.ledger
    )
    return version.read(importer.QUARANTINE).drop("payload")


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record that makes its snapshot fail validation, with all its invalid fields."""
    validated = feed.check_snapshots(Dataset(spark, data_dir).snapshots(), lenient=True)
    return feed.get_invalid_records(validated).drop("record")


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid record with an order key into the ledger's 23 typed columns."""
    inspected = feed.inspect_snapshots(
        Dataset(spark, data_dir).snapshots(), lenient=True
    )
    return feed.get_valid_orders(inspected)


def drop_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot ID, position and key of each record that has an order key."""
    return _read_keyed_records(spark, data_dir).select("snapshot_id", "pos", "order_id")


def optional_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the responsible user from each keyed record, regardless of the field's JSON type."""
    return feed.extract_record_users(_read_keyed_records(spark, data_dir))


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each keyed record's timestamps to timezone-naive seconds, flagging invalid values."""
    return feed.extract_record_times(_read_keyed_records(spark, data_dir))


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each keyed record's payment as a decimal, distinguishing blank from invalid values."""
    return feed.extract_record_amounts(_read_keyed_records(spark, data_dir))


def load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed snapshots and return the ledger. Invalid snapshots are rejected entirely."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_landing()
    return read_orders(
        importer.load_landing(spark, sandbox.at.landing, sandbox.at.ledger)
    )


def load_snapshots_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots, dropping only invalid records; return the ledger with a ``rescued`` flag."""
    sandbox = Sandbox(spark, data_dir)
    initial_version = Store(spark, sandbox.at.ledger).latest()
    ledger = importer.load_snapshots(
        initial_version, sandbox.data.snapshots(), lenient=True
    )
    return importer.with_rescued_flag(ledger)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders recovered by replaying the snapshots that a strict load quarantined."""
    sandbox = Sandbox(spark, data_dir)
    strict_version = importer.load_snapshots(
        Store(spark, sandbox.at.ledger).latest(), sandbox.data.snapshots()
    )
    replayed_version = importer.replay_quarantine(spark, sandbox.at.ledger)
    recovered = replayed_version.changes(ORDERS, since=strict_version.number)
    return recovered.select(col("batch_id").alias("snapshot_id"), *LEDGER_COLUMNS)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received, inserted and updated per snapshot."""
    dataset = Dataset(spark, data_dir)
    validated = feed.check_snapshots(dataset.snapshots()).select(
        *feed_audit.COUNTED_COLUMNS
    )
    counts = feed_audit.compute_load_counts(
        materialize(validated, "inspection"), dataset["order_ledger"]
    )
    return counts.drop("reason")


def rejected_order_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders to re-request because their latest record was in a rejected snapshot."""
    dataset = Dataset(spark, data_dir)
    return feed_audit.find_lost_orders(dataset.snapshots(), dataset["order_ledger"])


def poll_overlap_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether consecutive polls of a request overlap or may have missed orders."""
    return feed_audit.count_poll_overlaps(Dataset(spark, data_dir).snapshots())


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the API records, and report which fields are ignored."""
    return feed_audit.profile_field_types(Dataset(spark, data_dir).snapshots())


def _read_landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    sandbox.restore_landing()
    return read_snapshots(list_landing(spark, sandbox.at.landing), sandbox.at.landing)


def _read_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.drop_keyless(feed.explode_records(Dataset(spark, data_dir).snapshots()))
