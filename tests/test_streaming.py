"""Tests that streaming results are independent of batching, input order, restarts and replays."""

import json
import os
import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.operators.failures import summarize_order_progress
from ledgerloom.plans import importer
from ledgerloom.plans.collector import ATTEMPTS, REGISTRY
from ledgerloom.plans.ledger import read_ledger, init_ledger
from ledgerloom.plans.summary import read_ledger_and_summary
from ledgerloom.queries import streams_sql
from ledgerloom.queries.rehearsal import Sandbox
from ledgerloom.schemas import FAILURE_SET, LEDGER, REQUESTS
from ledgerloom.sources.dataset import TABLES, Dataset
from ledgerloom.sources.folder import Folder
from ledgerloom.sources.store import Store
from ledgerloom.streaming import events, health, orders, receipts
from ledgerloom.streaming.runner import AVAILABLE_NOW
from ledgerloom.streaming.service import OrderService
from tests.builders import (
    add_parquet_file,
    make_attempt,
    make_df,
    write_landing_file,
    order,
    values,
)
from tests.comparison import assert_matches_sql
from tests.fakes import document_hosts, order_api


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, data_dir):
    return Sandbox(spark, str(data_dir))


class StreamingSourceDir(Dataset):
    """A streaming source directory that tests populate one batch at a time."""

    def deliver(self, table, rows):
        add_parquet_file(Path(str(self.location(table))), TABLES[table], rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingSourceDir(spark, tmp_path / "inbox")


def split_into_random_batches(data_dir, table, num_batches=3):
    rows = pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[start::num_batches] for start in range(num_batches)]


def test_loader_ingests_late_files_exactly_once(spark, run, data_dir):
    def run_loader(checkpoint):
        paths = run.at
        query = orders.start_loader(
            spark, paths.landing, paths.ledger, checkpoint, AVAILABLE_NOW
        )
        query.awaitTermination()
        return values(paths.read(spark, "loads"))

    write_landing_file(run.at.landing, 1, b"")
    for batch in split_into_random_batches(data_dir, "order_snapshots", 2):
        for row in batch:
            if row["payload"] is not None:
                write_landing_file(
                    run.at.landing, row["snapshot_id"], row["payload"].encode()
                )
        loads = run_loader(run.at.checkpoints / "kept")

    assert run_loader(run.at.checkpoints / "lost") == loads
    assert (1, "malformed") in values(
        run.at.read(spark, "quarantine"), "snapshot_id", "reason"
    )
    assert_matches_sql(
        read_ledger(spark, run.at.ledger), streams_sql.STREAM_ORDER_UPSERT, data_dir
    )


def test_loader_ingests_restored_file_regardless_of_age(spark, layout):
    for snapshot_id, mtime in ((2, time.time()), (1, 1e9)):
        path = write_landing_file(
            layout.landing, snapshot_id, [{"order_id": snapshot_id}]
        )
        os.utime(path, (mtime, mtime))
        orders.start_loader(
            spark, layout.landing, layout.ledger, layout.checkpoints, AVAILABLE_NOW
        ).awaitTermination()

    assert values(read_ledger(spark, layout.ledger), "partner_order_id") == [
        ("1",),
        ("2",),
    ]


def test_streaming_and_batch_loaders_discover_same_files(spark, layout, tmp_path):
    batch_layout = replace(layout, ledger=Folder.at(spark, tmp_path / "batch"))

    def run_both_loaders():
        importer.load_landing(spark, batch_layout.landing, batch_layout.ledger)
        orders.start_loader(
            spark, layout.landing, layout.ledger, layout.checkpoints, AVAILABLE_NOW
        ).awaitTermination()
        for table in ("orders", "loads", "quarantine", "stray_files"):
            assert values(layout.read(spark, table)) == values(
                batch_layout.read(spark, table)
            )
        return Store(spark, layout.ledger).latest().number

    write_landing_file(layout.landing / "_x" / ".y", 1, [{"order_id": "hidden"}])
    write_landing_file(layout.landing, 2, b"")
    # Synthetic invalid UTF-8. One of these files is later rewritten with valid content.
    write_landing_file(layout.landing, 3, b"\xff")
    write_landing_file(layout.landing, 4, b"\xff")
    layout.landing.write("orders.json", b"[]", replace=False)
    run_both_loaders()
    write_landing_file(layout.landing, 3, [{"order_id": "mended"}])

    assert run_both_loaders() == run_both_loaders()
    assert values(layout.read(spark, "orders"), "partner_order_id") == [
        ("hidden",),
        ("mended",),
    ]
    rejected = values(layout.read(spark, "quarantine"), "snapshot_id", "reason")
    assert rejected == [(2, "malformed"), (4, "missing")]
    assert values(layout.read(spark, "stray_files")) == [("orders.json",)]


def test_summary_sync_recovers_from_crash_between_writes(
    spark, run, inbox, data_dir, monkeypatch
):
    def run_sync():
        stream_df = inbox.stream("order_batches", max_files=1)
        paths = run.at
        query = orders.start_ledger_and_summary_sync(
            stream_df, paths.ledger, paths.summary, paths.checkpoints, AVAILABLE_NOW
        )
        query.awaitTermination()

    def merge_and_crash(*args, original_merge=orders.merge_orders):
        original_merge(*args)
        raise RuntimeError("made-up crash")

    for batch in split_into_random_batches(data_dir, "order_batches"):
        inbox.deliver("order_batches", batch)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(orders, "merge_orders", merge_and_crash)
        run_sync()
    run_sync()

    _, summary = read_ledger_and_summary(spark, run.at.ledger, run.at.summary)
    assert_matches_sql(summary, streams_sql.STREAM_CUSTOMER_SUMMARY, data_dir)


@pytest.mark.parametrize("in_order", [True, False], ids=["in order", "shuffled"])
def test_change_log_matches_reference_sql(spark, run, inbox, data_dir, in_order):
    batches = split_into_random_batches(data_dir, "order_batches")
    if in_order:
        rows = sorted(sum(batches, []), key=lambda row: (row["batch_id"], row["pos"]))
        batches = [rows[:100], rows[100:200], rows[200:]]
    for batch in batches:
        inbox.deliver("order_batches", batch)
        stream_df = inbox.stream("order_batches")
        initial_df = run.data["order_ledger"]
        events.start_change_log(
            stream_df, initial_df, run.at.reports, run.at.checkpoints, AVAILABLE_NOW
        ).awaitTermination()

    log = events.ORDER_CHANGES.read(spark, run.at.reports)
    assert_matches_sql(log, streams_sql.STREAM_ORDER_CHANGES, data_dir)


def test_failure_alerts_handle_out_of_order_attempts(spark, run, inbox, data_dir):
    for batch in split_into_random_batches(data_dir, "download_attempts"):
        inbox.deliver("download_attempts", batch)
    attempts = inbox.stream("download_attempts", max_files=1)
    initial_df = run.data["failed_downloads"]

    events.start_failure_alerts(
        attempts, initial_df, run.at.reports, run.at.checkpoints, AVAILABLE_NOW
    ).awaitTermination()

    log = events.FAILURE_ALERTS.read(spark, run.at.reports)
    assert_matches_sql(log, streams_sql.STREAM_FAILURE_ALERTS, data_dir)


def test_replayed_attempt_does_not_duplicate_alert(spark, layout, inbox):
    first = make_attempt("1", 1, False)
    later = [make_attempt("1", 2, False), make_attempt("1", 3, True)]
    for batch in ([first], [first, *later]):
        inbox.deliver("download_attempts", batch)
        attempts = inbox.stream("download_attempts")
        initial_df = make_df(spark, FAILURE_SET, [])
        events.start_failure_alerts(
            attempts, initial_df, layout.reports, layout.checkpoints, AVAILABLE_NOW
        ).awaitTermination()

    appended = (
        Store(spark, layout.reports)
        .latest()
        .changes(events.FAILURE_ALERTS.events, since=1)
    )
    assert values(appended, "attempt", "alert") == [(3, "recovered")]


def test_backlog_handles_registrations_before_and_after_orders(
    spark, run, inbox, data_dir
):
    tables = ("order_ledger", "receipt_registry")
    for batches in zip(
        *(split_into_random_batches(data_dir, table) for table in tables)
    ):
        for table, batch in zip(tables, batches):
            inbox.deliver(table, batch)
        receipts.start_backlog(
            *map(inbox.stream, tables),
            run.at.reports,
            run.at.checkpoints,
            AVAILABLE_NOW,
        ).awaitTermination()

    backlog = Store(spark, run.at.reports).latest().read(receipts.BACKLOG)
    assert_matches_sql(backlog, streams_sql.STREAM_RECEIPT_BACKLOG, data_dir)


def test_health_monitor_does_not_double_count_polls(spark, layout, inbox, data_root):
    for batch in split_into_random_batches(data_root / "sf0.01", "api_polls"):
        inbox.deliver("api_polls", batch)
        health.start_health_monitor(
            inbox.stream("api_polls"), layout.reports, layout.checkpoints, AVAILABLE_NOW
        ).awaitTermination()

    totals = Store(spark, layout.reports).latest().read(health.API_HEALTH)
    assert_matches_sql(totals, streams_sql.STREAM_API_HEALTH, data_root / "sf0.01")


def test_restarted_collector_skips_completed_cycles(run, inbox, data_dir):
    collector = run.collector()
    for cycles in ([2, 1], [1, 2, 3, 4, 5, 6]):
        inbox.deliver(
            "receipt_responses", [{"cycle_no": cycle_no} for cycle_no in cycles]
        )
        receipts.start_collector(
            collector,
            run.at.checkpoints,
            AVAILABLE_NOW,
            inbox.stream("receipt_responses"),
        ).awaitTermination()

    progress = run.with_exported_paths(
        summarize_order_progress(collector.state().read(ATTEMPTS))
    )
    assert_matches_sql(progress, streams_sql.STREAM_RECEIPT_SYNC, data_dir)
    added = collector.state().read(REGISTRY).exceptAll(run.data["receipt_registry"])
    assert added.count() == added.select("partner_order_id").distinct().count() > 0


def test_late_cycle_is_processed_and_logged(spark, layout, inbox, trace, caplog):
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, [order("never succeeds")]))
    collector = layout.collector(spark, document_hosts({}, trace))
    for cycles in ([4], [4, 1, 3]):
        inbox.deliver(
            "receipt_responses", [{"cycle_no": cycle_no} for cycle_no in cycles]
        )
        receipts.start_collector(
            collector,
            layout.checkpoints,
            AVAILABLE_NOW,
            inbox.stream("receipt_responses"),
        ).awaitTermination()

    assert values(collector.run_cycle().read(ATTEMPTS), "cycle_no") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert "cycle 1 runs late, after cycle 4" in caplog.messages


def test_service_runs_on_processing_time_trigger_and_resumes_after_restart(
    spark, layout, trace
):
    requests = make_df(spark, REQUESTS, [{"request_id": 1, "body": "{}"}])

    def run_service_until(is_done, customer, document_response):
        info = {"document_url": "http://h/1"}
        payload = json.dumps(
            [{"order_id": 1, "customer_code": customer, "additional_info": info}]
        )
        api = order_api({"{}": [(200, payload.encode())]}, trace)
        hosts = document_hosts({"http://h/1": document_response}, trace)
        deadline = time.monotonic() + 240
        with OrderService(
            layout, requests, api, hosts, {"processingTime": "2 seconds"}
        ) as service:
            service.start()
            while not is_done():
                assert time.monotonic() < deadline
                assert not any(
                    query.awaitTermination(1) for query in service.streams.values()
                )

    def read_distinct(table, column):
        return {value for (value,) in values(layout.read(spark, table), column)}

    run_service_until(
        lambda: "repeat_failure" in read_distinct("attempts", "label"), "A", 503
    )
    run_service_until(
        lambda: read_distinct("customers", "customer_code") == {"B"}
        and read_distinct("registry", "md5_hash"),
        "B",
        b"receipt",
    )

    labels = [
        label
        for _, label in values(layout.read(spark, "attempts"), "cycle_no", "label")
    ]
    assert labels == [
        "first_failure",
        *["repeat_failure"] * (len(labels) - 2),
        "recovered",
    ]
    assert values(layout.read(spark, "registry"), "partner_order_id") == [("1",)]
    assert not spark.streams.active
