"""Tests for the receipt collector."""

import hashlib
import logging
import os
from pathlib import Path

import pytest

from ledgerloom.plans import audits
from ledgerloom.plans.collector import ATTEMPTS, FAILURES, REGISTRY, start_receipts
from ledgerloom.plans.ledger import delete_orders, merge_orders, init_ledger
from ledgerloom.plans.repair import repair_receipts
from ledgerloom.schemas import BATCHES, DELETES, LEDGER
from ledgerloom.sources.store import Version
from ledgerloom.sources.transport import Response, Transport
from tests.builders import (
    day,
    read_file_tree,
    make_df,
    keys,
    order,
    registration,
    values,
    write,
)
from tests.fakes import document_hosts, read_trace


def make_order_with_link(order_id, url, customer="A"):
    return order(order_id, customer, document_url=url)


@pytest.fixture
def cycle(spark, layout, trace):
    """Return a function that runs one collector cycle against stubbed host responses."""
    return lambda responses: layout.collector(
        spark, document_hosts(responses, trace)
    ).run_cycle(day(9))


def test_failures_are_isolated_per_order(spark, layout, trace, cycle):
    urls = {
        "filed": "https://h/a.pdf",
        "empty": "HTTP://h/empty",
        "missing_url": None,
        "bad_url": "file:///etc/passwd",
        "connection": "http://h/silent",
        "timeout": "http://h/slow",
        "http_error": "http://h/gone",
    }
    orders = [make_order_with_link(key, url, "../x") for key, url in urls.items()]
    orders.append(
        make_order_with_link(
            "unwritable", "http://h/b", customer="too long a name " * 20
        )
    )
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    responses = {urls["filed"]: b"abc", urls["empty"]: b"", "http://h/b": b"b"}

    state = cycle(
        {**responses, urls["timeout"]: TimeoutError(), urls["http_error"]: 404}
    )

    files = {
        "..%2Fx_receipts/empty_receipt.dat": b"",
        "..%2Fx_receipts/filed_receipt.pdf": b"abc",
    }
    assert read_file_tree(layout.receipt_files) == files
    assert values(state.read(REGISTRY), "receipt_path", "added_at", "md5_hash") == [
        (f"{layout.receipt_files}/{name}", day(9), hashlib.md5(content).hexdigest())
        for name, content in files.items()
    ]
    failed_ids = sorted({*urls, "unwritable"} - {"filed", "empty"})
    outcomes = values(
        state.read(ATTEMPTS).filter("outcome <> 'ok'"), "partner_order_id", "outcome"
    )
    assert outcomes == [(key, key) for key in failed_ids]
    assert values(state.read(FAILURES)) == [(key,) for key in failed_ids]
    requested_urls = [
        *responses,
        urls["connection"],
        urls["timeout"],
        urls["http_error"],
    ]
    assert sorted(read_trace(trace)) == sorted(
        f"GET {url} 30" for url in requested_urls
    )


def test_shared_url_is_requested_once_per_task(spark, layout, trace, cycle):
    orders = [
        make_order_with_link(str(number), "http://h/same") for number in range(200)
    ]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))

    state = cycle({"http://h/same": b"x"})

    assert (
        state.read(REGISTRY).count() == len(read_file_tree(layout.receipt_files)) == 200
    )
    assert len(read_trace(trace)) <= spark.sparkContext.defaultParallelism


def test_failed_order_is_fetched_once_without_duplicate_registration(
    spark, layout, trace, cycle
):
    orders = [
        make_order_with_link(key, f"http://h/{key}")
        for key in ("pending", "registered", "done")
    ]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    registry_df = make_df(
        spark, REGISTRY.schema, map(registration, ["registered", "done", "done"])
    )
    failures_df = make_df(
        spark, FAILURES.schema, keys("pending", "registered", "unknown")
    )
    start_receipts(spark, layout.receipts, registry_df, failures_df)

    for _ in range(2):
        state = cycle({row["document_url"]: b"x" for row in orders})
        registered_ids = [
            key for (key,) in values(state.read(REGISTRY), "partner_order_id")
        ]
        assert registered_ids == ["done", "done", "pending", "registered"]
        assert values(state.read(FAILURES)) == [("unknown",)]
        assert len(read_trace(trace)) == 2


def test_only_first_failure_is_logged_as_error(spark, layout, cycle, caplog):
    init_ledger(
        spark,
        layout.ledger,
        make_df(spark, LEDGER, [make_order_with_link("1", "http://h/1")]),
    )

    with caplog.at_level(logging.DEBUG, "ledgerloom"):
        for response in (503, 503, b"x"):
            state = cycle({"http://h/1": response})

    labels = values(state.read(ATTEMPTS), "cycle_no", "label")
    assert labels == [(1, "first_failure"), (2, "repeat_failure"), (3, "recovered")]
    assert [record.levelname for record in caplog.records] == ["ERROR", "DEBUG", "INFO"]
    assert state.read(FAILURES).isEmpty()


def test_later_cycles_pick_up_ledger_changes(spark, layout, cycle):
    orders = [
        make_order_with_link(key, "http://h/dead")
        for key in ("deleted", "relinked", "unchanged")
    ]
    orders.append(make_order_with_link("done", "http://h/a"))
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    cycle({"http://h/a": b"x"})
    changes = [
        write(1, 0, make_order_with_link(key, "http://h/a", "B"))
        for key in ("done", "new", "relinked")
    ]
    merge_orders(spark, layout.ledger, make_df(spark, BATCHES, changes))
    delete_orders(spark, layout.ledger, make_df(spark, DELETES, keys("deleted")))

    attempts_df = cycle({"http://h/a": b"x"}).read(ATTEMPTS).filter("cycle_no = 2")

    expected = [
        ("new", "ok"),
        ("relinked", "recovered"),
        ("unchanged", "repeat_failure"),
    ]
    assert values(attempts_df, "partner_order_id", "label") == expected


def test_recovers_from_crash_between_file_write_and_registry_commit(
    spark, layout, cycle, monkeypatch
):
    def crash(*_, **__):
        raise RuntimeError("made-up crash")

    init_ledger(
        spark,
        layout.ledger,
        make_df(spark, LEDGER, [make_order_with_link("1", "http://h/1")]),
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Version, "commit", crash)
        cycle({"http://h/1": b"first"})
    assert layout.read(spark, "registry").isEmpty()

    state = cycle({"http://h/1": b"second"})

    assert read_file_tree(layout.receipt_files) == {
        "A_receipts/1_receipt.dat": b"second"
    }
    assert values(state.read(REGISTRY), "md5_hash") == [
        (hashlib.md5(b"second").hexdigest(),)
    ]


def test_worker_crash_does_not_lose_or_duplicate_receipts(spark, layout, trace):
    def send(request):
        if request.url.endswith("/37") and not trace.exists():
            trace.touch()
            os._exit(1)
        return Response(200, request.url.encode())

    orders = [
        make_order_with_link(str(number), f"http://h/{number}") for number in range(60)
    ]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))

    state = layout.collector(spark, Transport.using(send)).run_cycle(day(9))

    assert trace.exists()
    assert values(state.read(REGISTRY), "partner_order_id") == sorted(
        (str(n),) for n in range(60)
    )
    assert set(values(audits.receipt_checksums(spark, layout), "verdict")) == {("ok",)}


def test_damaged_receipt_is_restored_only_if_checksum_matches(
    spark, layout, trace, cycle
):
    order_ids = ("altered", "changed", "dead", "intact", "lost")
    orders = [make_order_with_link(key, f"http://{key}") for key in order_ids]
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, orders))
    responses = {f"http://{key}": key.encode() for key in order_ids}
    cycle(responses)
    files = {
        key: Path(f"{layout.receipt_files}/A_receipts/{key}_receipt.dat")
        for key in order_ids
    }
    for key in ("altered", "changed", "dead"):
        files[key].write_bytes(b"made-up damage")
    files["lost"].unlink()
    hosts = document_hosts(
        {**responses, "http://changed": b"new", "http://dead": 404}, trace
    )

    report_df = repair_receipts(
        audits.damaged_receipts(spark, layout), layout.receipt_files, hosts
    )

    assert values(report_df, "partner_order_id", "damage", "outcome") == [
        ("altered", "mismatch", "restored"),
        ("changed", "mismatch", "changed_at_host"),
        ("dead", "mismatch", "http_error"),
        ("lost", "missing", "restored"),
    ]
    assert files["changed"].read_bytes() == b"made-up damage"
    still_damaged = values(audits.damaged_receipts(spark, layout), "partner_order_id")
    assert still_damaged == [("changed",), ("dead",)]


def test_repair_rejects_registry_paths_outside_base_folder(
    spark, layout, trace, tmp_path
):
    init_ledger(
        spark,
        layout.ledger,
        make_df(spark, LEDGER, [make_order_with_link("1", "http://h/1")]),
    )
    paths = [f"{tmp_path}/outside", f"{layout.receipt_files}/../outside"]
    entries = [
        registration("1", receipt_path=p, md5_hash=hashlib.md5().hexdigest())
        for p in paths
    ]
    start_receipts(spark, layout.receipts, make_df(spark, REGISTRY.schema, entries))
    hosts = document_hosts({"http://h/1": b""}, trace)

    report_df = repair_receipts(
        audits.damaged_receipts(spark, layout), layout.receipt_files, hosts
    )

    assert values(report_df, "outcome") == [("unwritable",)] * 2
    assert not (tmp_path / "outside").exists()
