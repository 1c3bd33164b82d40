"""Event logs derived by comparing each row with the previous one: order changes and download alerts.

An order's state is its latest row. It is kept in a table rather than Spark's state store, because
a stateful function would process all rows of a hot order in one task, and because an out-of-order
row can invalidate events that are already logged. For an order with late data, the events are
recomputed from its history and the differences are appended as corrections. The final log is
therefore independent of micro-batch boundaries, and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators import failures, history
from ledgerloom.operators.keyed import get_latest_per_key, upsert_by_key
from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.schemas import (
    INT,
    LONG,
    MONEY,
    ORDER_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledgerloom.scratch import temporary_table
from ledgerloom.sources.folder import Location
from ledgerloom.sources.store import REMOVED, Store, Table, Version
from ledgerloom.streaming.runner import EVERY_20_SECONDS, Trigger, start_stream


@dataclass(frozen=True)
class EventLog:
    """An event log definition: input schema ``rows``, sort columns ``order`` and table ``events``.

    ``derive`` computes the events from input rows and the initial states of their orders.
    """

    rows: StructType
    order: tuple[str, ...]
    events: Table
    derive: Callable[[DataFrame, DataFrame], DataFrame]

    @property
    def _history(self) -> Table:
        return Table("history", self.rows)

    @property
    def _states(self) -> Table:
        return Table("states", self.rows, key=(ORDER_KEY,))

    def read(self, spark: SparkSession, location: Location) -> DataFrame:
        """Return the events logged so far, with all corrections applied."""
        return Store(spark, location).latest().read(self.events)

    def append(
        self, version: Version, rows: DataFrame, initial_states: DataFrame
    ) -> Version:
        """Log events for new rows. ``initial_states`` holds the states before the stream began."""
        if version.number == 0:
            return self._commit(version, rows, rows, self.derive(rows, initial_states))

        position = struct(*self.order)
        first_positions = rows.groupBy(ORDER_KEY).agg(F.min(position).alias("_first"))
        stored_states = version.read(self._states).join(first_positions, ORDER_KEY)
        flagged_states = stored_states.withColumn("_is_late", col("_first") <= position)
        with temporary_table(flagged_states, "states") as states:
            late_keys = states.filter("_is_late").select(ORDER_KEY)
            prior_states = upsert_by_key(
                initial_states, states.filter("NOT _is_late"), [ORDER_KEY]
            )
            if late_keys.isEmpty():
                return self._commit(
                    version, rows, rows, self.derive(rows, prior_states)
                )
            return self._correct(version, rows, late_keys, prior_states)

    def start(
        self,
        rows: DataFrame,
        initial_states: DataFrame,
        location: Location,
        checkpoint: Location,
        trigger: Trigger,
    ) -> StreamingQuery:
        """Append each micro-batch to the log. ``initial_states`` must be the same on restart."""
        store = Store(rows.sparkSession, location)
        return start_stream(
            rows,
            lambda batch: self.append(store.latest(), batch, initial_states),
            checkpoint,
            trigger,
        )

    def _correct(
        self,
        version: Version,
        rows: DataFrame,
        late_keys: DataFrame,
        prior_states: DataFrame,
    ) -> Version:
        """Log new rows, recomputing events from history for the orders in ``late_keys``."""
        hot_keys = HotKeys.find(version.read(self._history), ORDER_KEY)
        history_rows = salted_join(
            version.read(self._history), late_keys, [ORDER_KEY], hot_keys, "inner"
        )
        logged_events = salted_join(
            version.read(self.events), late_keys, [ORDER_KEY], hot_keys, "inner"
        )
        dedup_keys = [ORDER_KEY, *self.order]
        existing_keys = history_rows.select(*dedup_keys).distinct()
        new_rows = get_latest_per_key(rows, dedup_keys, self.order).join(
            existing_keys, dedup_keys, "left_anti"
        )
        all_rows = rows.unionByName(history_rows)
        corrections = self._differences(
            logged_events, self.derive(all_rows, prior_states)
        )
        return self._commit(version, new_rows, all_rows, corrections)

    def _differences(
        self, logged_events: DataFrame, recomputed_events: DataFrame
    ) -> DataFrame:
        retracted_events = logged_events.join(
            recomputed_events, list(self.events.key), "left_anti"
        )
        return (
            recomputed_events.subtract(logged_events.select(*recomputed_events.columns))
            .withColumn(REMOVED, lit(False))
            .unionByName(retracted_events.withColumn(REMOVED, lit(True)))
        )

    def _commit(
        self,
        version: Version,
        new_rows: DataFrame,
        processed_rows: DataFrame,
        events: DataFrame,
    ) -> Version:
        states = get_latest_per_key(processed_rows, [ORDER_KEY], self.order)
        return version.commit(
            add={self._history: new_rows, self._states: states, self.events: events}
        )


ORDER_CHANGES = EventLog(
    rows=schemas.BATCHES,
    order=schemas.BATCH_ORDER,
    events=Table(
        "order_changes",
        build_schema(
            batch_id=LONG,
            pos=INT,
            partner_order_id=STRING,
            op=STRING,
            old_status=INT,
            new_status=INT,
            old_customer_code=STRING,
            new_customer_code=STRING,
            old_payment_amount=MONEY,
            new_payment_amount=MONEY,
        ),
        key=schemas.BATCH_ORDER,
    ),
    derive=history.change_events,
)

FAILURE_ALERTS = EventLog(
    rows=schemas.DOWNLOAD_LOG,
    order=failures.ATTEMPT_ORDER,
    events=Table(
        "failure_alerts",
        build_schema(
            partner_order_id=STRING,
            attempt=LONG,
            attempted_at=TIMESTAMP_NTZ,
            alert=STRING,
            error=STRING,
        ),
        key=(ORDER_KEY, *failures.ATTEMPT_ORDER),
    ),
    derive=lambda attempts, states: failures.get_alerts(
        attempts, states.filter("NOT ok")
    ),
)


def start_change_log(
    batches: DataFrame,
    initial_ledger: DataFrame,
    location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Log inserts and updates from a stream of order batches, skipping no-op writes."""
    return ORDER_CHANGES.start(batches, initial_ledger, location, checkpoint, trigger)


def start_failure_alerts(
    attempts: DataFrame,
    initial_failures: DataFrame,
    location: Location,
    checkpoint: Location,
    trigger: Trigger = EVERY_20_SECONDS,
) -> StreamingQuery:
    """Log an alert when an order's download starts failing and when it recovers."""
    initial_states = initial_failures.select(ORDER_KEY, lit(False).alias("ok"))
    return FAILURE_ALERTS.start(attempts, initial_states, location, checkpoint, trigger)
