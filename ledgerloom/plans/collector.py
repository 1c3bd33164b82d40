"""Receipt collector: download, store and register each order's receipt, and retry failures.

Each cycle first writes its files and an attempts table. The registry and failure set are derived
from that table and committed atomically with it. A crashed cycle commits nothing: its orders stay
pending, their files are rewritten on retry, and each receipt is registered exactly once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from ledgerloom import schemas
from ledgerloom.functions.orders import timestamp_ntz_literal
from ledgerloom.functions.outcomes import classify_attempt
from ledgerloom.operators import failures, receipts
from ledgerloom.plans.ledger import ORDERS
from ledgerloom.plans.totals import ObservedMetrics
from ledgerloom.schemas import (
    BINARY,
    BOOLEAN,
    INT,
    LONG,
    ORDER_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledgerloom.sources.documents import fetch_documents, fetch_and_store_documents
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.store import REMOVED, Rows, Store, Table, Version
from ledgerloom.sources.transport import HTTP, Transport

log = logging.getLogger(__name__)

_FETCH_SCHEMA = build_schema(
    schemas.RECEIPT_WORK,
    cycle_no=INT,
    outcome=STRING,
    http_status=INT,
    size_bytes=LONG,
    md5_hash=STRING,
    error=STRING,
)

REGISTRY = Table("registry", schemas.REGISTRY)
FAILURES = Table("failures", schemas.FAILURE_SET, key=(ORDER_KEY,))
ATTEMPTS = Table(
    "attempts",
    build_schema(
        _FETCH_SCHEMA,
        receipt_path=STRING,
        attempted_at=TIMESTAMP_NTZ,
        registered=BOOLEAN,
        label=STRING,
    ),
)
DOWNLOADS = Table("downloads", build_schema(_FETCH_SCHEMA, content=BINARY))

_LAST_CYCLE_KEY = "last_cycle"
_FINISHED_CYCLES_KEY = "finished_cycles"
_LOG_LEVELS = {
    "ok": logging.INFO,
    "recovered": logging.INFO,
    "first_failure": logging.ERROR,
    "repeat_failure": logging.DEBUG,
}


def start_receipts(
    spark: SparkSession,
    location: Location,
    registry: Rows | None = None,
    failure_set: Rows | None = None,
) -> Version:
    """Initialize the store from an existing registry and failure set without copying Parquet files."""
    initial_data = {REGISTRY: registry, FAILURES: failure_set}
    tables = {table: rows for table, rows in initial_data.items() if rows is not None}
    return Store(spark, location).latest().commit(replace=tables)


@dataclass(frozen=True)
class ReceiptCollector:
    """Downloads receipts for the ledger at ``ledger_location`` into ``base_folder``.

    The registry, failure set and attempt log are stored at ``receipts_location``. ``tasks`` and the
    transport's thread count limit download concurrency; all cores are used by default.
    """

    spark: SparkSession
    ledger_location: Location
    receipts_location: Location
    base_folder: Location
    transport: Transport = HTTP
    tasks: int | None = None

    def state(self) -> Version:
        """Return the latest committed version of the collector's tables."""
        return Store(self.spark, self.receipts_location).latest()

    def last_attempts(self) -> DataFrame:
        """Return the download attempts from the most recent cycle."""
        state = self.state()
        last_cycle = state.progress.get(_LAST_CYCLE_KEY)
        return (
            self._read_attempts(last_cycle["attempts"])
            if last_cycle
            else state.read(ATTEMPTS)
        )

    def run_cycle(
        self, now: datetime | None = None, cycle_no: int | None = None
    ) -> Version:
        """Attempt each pending or failing download once, registering successes at time ``now``.

        ``cycle_no`` defaults to the next cycle number. Completed cycles are skipped; out-of-order
        cycles run normally.
        """
        state = self.state()
        ledger = Store(self.spark, self.ledger_location).latest()
        completed_ranges = state.progress.get(_FINISHED_CYCLES_KEY, [])
        if cycle_no is None:
            cycle_no = completed_ranges[-1][1] + 1 if completed_ranges else 1
        if any(start <= cycle_no <= end for start, end in completed_ranges):
            return state
        if completed_ranges and cycle_no < completed_ranges[-1][1]:
            log.warning(
                "cycle %d runs late, after cycle %d", cycle_no, completed_ranges[-1][1]
            )

        now = now or datetime.now().replace(microsecond=0)
        folder, counts = self._attempt(
            state.store, self._work(state, ledger), cycle_no, now
        )
        path = state.store.path_of(folder)
        attempts_df = self._read_attempts(path)
        tables = {ATTEMPTS: folder}
        if counts["ok"] or counts["recovered"]:
            tables[REGISTRY] = receipts.build_new_registrations(attempts_df)
        if any(counts[label] for label in failures.STATE_CHANGES):
            transitions_df = attempts_df.filter(
                col("label").isin(*failures.STATE_CHANGES)
            )
            tables[FAILURES] = transitions_df.withColumn(
                REMOVED, col("outcome") == "ok"
            )
        cycle_metadata = {
            "attempts": path,
            "ledger_version": ledger.number,
            "own_version": state.number + 1,
        }
        progress = {
            _LAST_CYCLE_KEY: cycle_metadata,
            _FINISHED_CYCLES_KEY: _add_to_ranges(completed_ranges, cycle_no),
        }
        return state.commit(add=tables, progress=progress)

    def run_cycles(self, cycles_df: DataFrame, now: datetime | None = None) -> Version:
        """Run one cycle for each distinct ``cycle_no``, in ascending order."""
        for (cycle_no,) in sorted(cycles_df.select("cycle_no").distinct().collect()):
            self.run_cycle(now, cycle_no)
        return self.state()

    def _work(self, state: Version, ledger: Version) -> DataFrame:
        """Return the orders that need a download attempt.

        After a cycle, only its failures and orders written since can need a receipt. A full ledger
        join is therefore only required on the first cycle or after external changes.
        """
        last_cycle = state.progress.get(_LAST_CYCLE_KEY)
        changes_df = None
        if last_cycle and last_cycle["own_version"] == state.number:
            failed_df = (
                self._read_attempts(last_cycle["attempts"])
                .filter("outcome <> 'ok'")
                .selectExpr(
                    *schemas.RECEIPT_WORK.names, "registered", "true AS failing"
                )
            )
            if last_cycle["ledger_version"] == ledger.number:
                return failed_df
            changes_df = ledger.changes(ORDERS, since=last_cycle["ledger_version"])
        registry_df = state.read(REGISTRY)
        failure_set_df = state.read(FAILURES)
        if changes_df is None:
            return receipts.get_orders_to_download(
                ledger.read(ORDERS), registry_df, failure_set_df
            )
        pending_df = receipts.get_orders_to_download(
            changes_df.filter(~col(REMOVED)),
            registry_df.join(changes_df, ORDER_KEY, "left_semi"),
            failure_set_df.join(changes_df, ORDER_KEY, "left_semi"),
        )
        return failed_df.join(changes_df, ORDER_KEY, "left_anti").unionByName(
            pending_df
        )

    def _attempt(
        self, store: Store, pending_df: DataFrame, cycle_no: int, now: datetime
    ) -> tuple[Folder, dict[str, int]]:
        """Download and store receipts in one pass; return the attempts folder and counts by label."""
        requests_df = pending_df.withColumn("cycle_no", lit(cycle_no))
        base_folder = Folder.at(self.spark, self.base_folder)
        results_df = fetch_and_store_documents(
            requests_df, self.transport, base_folder, self.tasks
        )
        label = classify_attempt(col("outcome") == "ok", was_failing=col("failing"))
        attempts_df = results_df.withColumns(
            {"attempted_at": timestamp_ntz_literal(now), "label": label}
        )

        metrics = ObservedMetrics(
            **{name: count_if(col("label") == name) for name in _LOG_LEVELS}
        )
        folder = store.write(ATTEMPTS, metrics.of(attempts_df.to(ATTEMPTS.schema)))
        counts = metrics.values()
        for name, order_count in counts.items():
            if order_count:
                log.log(
                    _LOG_LEVELS[name],
                    "cycle %d: %s for %d orders",
                    cycle_no,
                    name,
                    order_count,
                )
        return folder, counts

    def _read_attempts(self, path: str) -> DataFrame:
        folder = Store(self.spark, self.receipts_location).folder_at(path)
        return self.spark.read.schema(ATTEMPTS.schema).parquet(folder.uri)


def download_documents(
    spark: SparkSession,
    pending_df: DataFrame,
    transport: Transport,
    location: Location,
    cycle_no: int = 1,
) -> Version:
    """Download pending documents into a table so they can be reused without refetching."""
    downloads_df = fetch_documents(
        pending_df.withColumn("cycle_no", lit(cycle_no)), transport
    )
    return Store(spark, location).latest().commit(replace={DOWNLOADS: downloads_df})


def update_failure_set(
    spark: SparkSession, location: Location, attempts_df: DataFrame
) -> DataFrame:
    """Apply an attempt log to the stored failure set, overwrite it and return the result."""
    state = Store(spark, location).latest()
    return _overwrite_table(
        state, FAILURES, failures.next_failure_set(state.read(FAILURES), attempts_df)
    )


def deduplicate_registry(spark: SparkSession, location: Location) -> DataFrame:
    """Deduplicate the stored registry by order and return it with a ``copies`` count."""
    state = Store(spark, location).latest()
    return _overwrite_table(
        state, REGISTRY, receipts.deduplicate_by_order(state.read(REGISTRY))
    )


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Return sorted inclusive ``[start, end]`` ranges with ``number`` added, merging adjacent ones."""
    merged = []
    for start, end in sorted([*ranges, [number, number]]):
        if merged and merged[-1][1] + 1 == start:
            start = merged.pop()[0]
        merged.append([start, end])
    return merged


def _overwrite_table(state: Version, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df`` and read it back, including extra columns table readers ignore."""
    folder = state.store.write(table, df)
    state.commit(replace={table: folder})
    return state.store.spark.read.schema(df.schema).parquet(folder.uri)
