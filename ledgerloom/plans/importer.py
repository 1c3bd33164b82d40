"""Order importer: poll the API, write responses to a landing folder and load them into the ledger."""

from __future__ import annotations

import logging
import time
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    nvl2,
    raise_error,
    when,
)

from ledgerloom.operators import feed
from ledgerloom.operators.feed_audit import compute_load_counts
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.plans.ledger import ORDERS, commit_batches
from ledgerloom.plans.totals import ObservedMetrics
from ledgerloom.schemas import (
    BATCHES,
    BOOLEAN,
    INT,
    LEDGER_COLUMNS,
    LONG,
    STRING,
    build_schema,
)
from ledgerloom.scratch import temporary_table
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.landing import (
    snapshot_file_name,
    list_landing,
    read_snapshots,
    write_snapshot_files,
)
from ledgerloom.sources.order_api import OrderApi, send_polls
from ledgerloom.sources.store import REMOVED, Store, Table, Version

log = logging.getLogger(__name__)

POLLS = Table(
    "polls",
    build_schema(
        poll_id=LONG,
        request_id=LONG,
        sends=INT,
        final_status=INT,
        outcome=STRING,
        received=LONG,
        error=STRING,
    ),
)

# These tables share the ledger's store, so they are committed atomically with the orders.
LOADS = Table(
    "loads",
    build_schema(
        snapshot_id=LONG,
        accepted=BOOLEAN,
        received=LONG,
        added=LONG,
        updated=LONG,
        reason=STRING,
    ),
    key=("snapshot_id",),
)
QUARANTINE = Table(
    "quarantine",
    build_schema(
        snapshot_id=LONG,
        request_id=LONG,
        reason=STRING,
        payload_bytes=LONG,
        records=LONG,
        first_bad_pos=INT,
        payload=STRING,
    ),
    key=("snapshot_id",),
)
BAD_RECORDS = Table(
    "bad_records",
    build_schema(
        snapshot_id=LONG, pos=INT, order_id=STRING, faults=STRING, record=STRING
    ),
    key=("snapshot_id", "pos"),
)
UNRECOGNIZED_FILES = Table("stray_files", build_schema(name=STRING))

_POLL_FAILURES = ("login_failed", "no_reply", "http_error", "not_json", "unwritable")
_MAX_REQUEST_ID = 999_999


def assign_poll_ids(requests_df: DataFrame) -> DataFrame:
    """Assign each request a ``poll_id``: the current time in microseconds plus its ``request_id``.

    Timestamp-based IDs increase across runs without stored state. Out-of-range request IDs raise an
    error, since a large one would make its snapshot appear newer than later ones.
    """
    request_id = col("request_id")
    range_error = raise_error(f"request ids must be from 0 to {_MAX_REQUEST_ID}")
    offset = when(request_id.between(0, _MAX_REQUEST_ID), request_id).otherwise(
        range_error
    )
    return requests_df.withColumn("poll_id", offset + time.time_ns() // 1000)


def get_scheduled_polls(schedule_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Inner join scheduled polls ``(poll_id, request_id)`` to their requests to add ``body``."""
    return schedule_df.select("poll_id", "request_id").join(
        broadcast_if_small(requests_df), "request_id"
    )


def poll_api(
    spark: SparkSession,
    polls_df: DataFrame,
    api: OrderApi,
    landing: Location,
    poll_log: Location,
) -> Version:
    """Send polls ``(poll_id, request_id, body)``, write responses to ``landing`` and log outcomes.

    Polls already in the log are skipped. If a failed task or run already wrote a poll's response,
    the existing file is kept and logged instead of the new response.
    """
    log_version = Store(spark, poll_log).latest()
    responses_df = send_polls(
        polls_df.join(log_version.read(POLLS), "poll_id", "left_anti"), api
    )
    snapshots_df = responses_df.withColumn("snapshot_id", col("poll_id"))
    outcome = (
        when(isnotnull("write_error"), "unwritable")
        .when(isnotnull("kept") | (col("outcome") == "answered"), "landed")
        .otherwise(col("outcome"))
    )
    result_cols = {
        "outcome": outcome,
        "received": nvl2(
            "kept", json_array_length(col("kept").cast(STRING)), "received"
        ),
        "error": when(isnull("kept"), coalesce("write_error", "error")),
    }
    results_df = write_snapshot_files(
        snapshots_df, Folder.at(spark, landing)
    ).withColumns(result_cols)
    was_unauthorized = (col("sends") > 1) | (
        col("final_status") == HTTPStatus.UNAUTHORIZED.value
    )
    metrics = ObservedMetrics(
        received=F.sum("received"),
        refused=count_if(was_unauthorized),
        **{
            name: count_if(col("outcome") == name)
            for name in ("landed", *_POLL_FAILURES)
        },
    )
    log_version = log_version.commit(add={POLLS: metrics.of(results_df)})

    counts = metrics.values()
    if counts["refused"]:
        api.forget_token()
    for failure in filter(counts.get, _POLL_FAILURES):
        log.error("%s for %d polls", failure, counts[failure])
    log.info("%(landed)d polls landed, with %(received)d records", counts)
    return log_version


def load_landing(
    spark: SparkSession,
    landing: Location,
    ledger_location: Location,
    *,
    lenient: bool = False,
) -> Version:
    """Incrementally load landing files into the ledger without rereading processed files.

    Unreadable files are retried on every run. Files that don't match the snapshot naming pattern
    are recorded in ``UNRECOGNIZED_FILES``. If nothing is new, nothing is committed.
    """
    ledger = Store(spark, ledger_location).latest()
    folder = Folder.at(spark, landing)
    return _load_files(ledger, list_landing(spark, folder), folder, lenient)


def load_polled(
    spark: SparkSession,
    poll_log: Location,
    landing: Location,
    ledger_location: Location,
) -> Version:
    """Like :func:`load_landing`, but load only files in the poll log, avoiding a directory listing."""
    landed_df = Store(spark, poll_log).latest().read(POLLS).filter("outcome = 'landed'")
    files_df = landed_df.selectExpr("poll_id AS snapshot_id", "request_id")
    ledger = Store(spark, ledger_location).latest()
    folder = Folder.at(spark, landing)
    return _load_files(
        ledger, files_df.withColumn("name", snapshot_file_name()), folder, lenient=False
    )


def sync_orders(
    spark: SparkSession,
    polls_df: DataFrame,
    api: OrderApi,
    landing: Location,
    poll_log: Location,
    ledger_location: Location,
) -> Version:
    """Poll the API, write the responses to ``landing`` and load the landing files into the ledger."""
    poll_api(spark, polls_df, api, landing, poll_log)
    return load_landing(spark, landing, ledger_location)


def load_snapshots(
    ledger: Version, snapshots_df: DataFrame, *, lenient: bool = False
) -> Version:
    """Upsert snapshots into the ledger, record load counts and quarantine rejects in one commit.

    One invalid record rejects its entire snapshot. If ``lenient``, only that record is rejected.
    """
    metrics = ObservedMetrics(
        accepted=count_if("accepted"),
        rejected=count_if(~col("accepted")),
        added=F.sum("added"),
        updated=F.sum("updated"),
    )
    validation_df = feed.inspect_snapshots(snapshots_df, lenient=lenient)
    with temporary_table(validation_df, "inspection") as validated_df:
        if validated_df.isEmpty():
            return ledger
        orders_df = feed.get_valid_orders(validated_df).withColumnRenamed(
            "snapshot_id", "batch_id"
        )
        tables = {
            LOADS: metrics.of(compute_load_counts(validated_df, ledger.read(ORDERS))),
            QUARANTINE: _build_quarantine_changes(ledger, validated_df),
        }
        if lenient:
            tables[BAD_RECORDS] = feed.get_invalid_records(validated_df)
        updated_ledger = commit_batches(
            ledger, orders_df.to(BATCHES), together_with=tables
        )
    log.info(
        "%(accepted)d snapshots loaded, %(rejected)d rejected; "
        "%(added)d orders added, %(updated)d updated",
        metrics.values(),
    )
    return updated_ledger


def replay_quarantine(spark: SparkSession, ledger_location: Location) -> Version:
    """Load valid records from snapshots rejected as ``bad_record`` and clear their quarantine entries.

    Records keep their original feed position, so they never overwrite newer records.
    """
    ledger = Store(spark, ledger_location).latest()
    quarantined_df = ledger.read(QUARANTINE).filter("reason = 'bad_record'")
    return load_snapshots(ledger, quarantined_df, lenient=True)


def with_rescued_flag(ledger: Version) -> DataFrame:
    """Return orders with a ``rescued`` flag, set if their snapshot required a lenient load."""
    rescued_batches_df = ledger.read(BAD_RECORDS).selectExpr(
        "snapshot_id AS batch_id", "true AS rescued"
    )
    orders_df = ledger.read(ORDERS)
    has_batch_id = isnotnull("batch_id")
    # Orders not loaded from a snapshot have a null join key, so they bypass the join to avoid skew.
    flagged_df = orders_df.filter(has_batch_id).join(
        rescued_batches_df.distinct(), "batch_id", "left"
    )
    return flagged_df.unionByName(
        orders_df.filter(~has_batch_id), allowMissingColumns=True
    ).select(*LEDGER_COLUMNS, isnotnull("rescued").alias("rescued"))


def quarantine_snapshots(
    spark: SparkSession, snapshots_df: DataFrame, location: Location
) -> Version:
    """Quarantine snapshots that fail validation, without modifying any orders."""
    rejected_df = feed.get_rejected_snapshots(feed.check_snapshots(snapshots_df))
    return Store(spark, location).latest().commit(add={QUARANTINE: rejected_df})


def _load_files(
    ledger: Version, files_df: DataFrame, landing: Folder, lenient: bool
) -> Version:
    processed_df = ledger.read(LOADS).selectExpr(
        "snapshot_id", "reason <=> 'missing' AS is_retry"
    )
    pending_df = files_df.join(processed_df, "snapshot_id", "left").filter(
        "is_retry IS NOT FALSE"
    )
    metrics = ObservedMetrics(
        snapshots=F.count("snapshot_id"), strays=count_if(isnull("snapshot_id"))
    )
    with temporary_table(metrics.of(pending_df), "landing") as new_files_df:
        counts = metrics.values()
        if counts["strays"]:
            ledger = _record_unrecognized_files(
                ledger, new_files_df.filter(isnull("snapshot_id"))
            )
        if not counts["snapshots"]:
            return ledger
        snapshots_df = read_snapshots(new_files_df, landing).filter(
            "is_retry IS NULL OR payload IS NOT NULL"
        )
        return load_snapshots(ledger, snapshots_df, lenient=lenient)


def _record_unrecognized_files(ledger: Version, unrecognized_df: DataFrame) -> Version:
    new_files_df = unrecognized_df.join(
        ledger.read(UNRECOGNIZED_FILES), "name", "left_anti"
    )
    if count := new_files_df.count():
        log.error("%d landed files are not named like snapshots", count)
        return ledger.commit(add={UNRECOGNIZED_FILES: new_files_df})
    return ledger


def _build_quarantine_changes(ledger: Version, validated_df: DataFrame) -> DataFrame:
    """Return upserts for rejected snapshots and tombstones for quarantined ones now accepted."""
    rejected_df = feed.get_rejected_snapshots(validated_df).withColumn(
        REMOVED, lit(False)
    )
    accepted_df = validated_df.filter(isnull("reason")).select("snapshot_id").distinct()
    deletes_df = accepted_df.join(ledger.read(QUARANTINE), "snapshot_id", "left_semi")
    return rejected_df.unionByName(
        deletes_df.withColumn(REMOVED, lit(True)), allowMissingColumns=True
    )
