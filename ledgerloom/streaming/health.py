"""A streaming job that monitors the poller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.feed_audit import summarize_api_health
from ledgerloom.schemas import DATE, LONG, TIMESTAMP_NTZ, build_schema
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import Store, Table
from ledgerloom.streaming.runner import EVERY_20_SECONDS, Trigger, start_aggregate

API_HEALTH = Table(
    "api_health",
    build_schema(
        request_id=LONG,
        poll_date=DATE,
        polls=LONG,
        renewals=LONG,
        answered=LONG,
        failed=LONG,
        received=LONG,
        last_answered_at=TIMESTAMP_NTZ,
    ),
    key=("request_id", "poll_date"),
)


def start_health_monitor(
    polls: DataFrame,
    location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Maintain daily counts per request from a stream of polls.

    There is no watermark, so late polls always count toward their own day; the state is one row
    per request and day. Totals are upserted, so a replayed batch is not double-counted.
    """
    store = Store(polls.sparkSession, location)
    return start_aggregate(
        summarize_api_health(polls),
        lambda totals: store.latest().commit(add={API_HEALTH: totals}),
        checkpoint,
        trigger,
    )
