"""Tests for queries on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.queries import customers, feed, ledger, receipts
from ledgerloom.sources.dataset import TABLES
from tests.builders import (
    add_parquet_file,
    day,
    keys,
    order,
    registration,
    values,
    write,
)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given table rows. All other tables are empty."""

    def run_query(query, *columns, **rows_by_table):
        for table, schema in TABLES.items():
            add_parquet_file(
                tmp_path / f"{table}.parquet", schema, rows_by_table.get(table, [])
            )
        return values(query(spark, str(tmp_path)), *columns)

    return run_query


def path(customer, file_name):
    return f"/data/receipts/{customer}_receipts/{file_name}"


def make_receipt_file(receipt_path, content):
    return {"receipt_path": receipt_path, "modified_at": day(1), "content": content}


def make_response(url, cycle_no, status=200):
    return {
        "document_url": url,
        "cycle_no": cycle_no,
        "http_status": status,
        "wait_ms": 1,
    }


@pytest.mark.parametrize(
    "query, expected",
    [
        (ledger.insert_new, [("known", "A", 1), ("new", "C", 4), ("other", "A", 1)]),
        (ledger.update_matched, [("known", None, 3), ("other", "A", 1)]),
    ],
)
def test_insert_only_and_update_only_merges(ask, query, expected):
    incoming = [order("known", "B", 2), order("new", "B", 2), order("known", None, 3)]
    batches = [
        write(2, 0, order("new", "C", 4)),
        *(write(1, *row) for row in enumerate(incoming)),
    ]
    tables = {
        "order_ledger": [order("known"), order("other")],
        "order_batches": batches,
    }
    assert (
        ask(query, "partner_order_id", "customer_code", "status", **tables) == expected
    )


def test_table_scan_flags_registered_orders_without_duplicates(ask):
    registry = map(registration, ["a", "a", "gone"])
    tables = {"order_ledger": [order("a"), order("b")], "receipt_registry": registry}
    actual = ask(ledger.table_scan, "partner_order_id", "registered", **tables)
    assert actual == [("a", True), ("b", False)]


def test_replaying_empty_quarantine_returns_no_rows(ask):
    valid_snapshot = {"snapshot_id": 1, "request_id": 1, "payload": '[{"order_id": 1}]'}
    assert ask(feed.replay_quarantine, order_snapshots=[valid_snapshot]) == []


def test_stale_overwrites(ask):
    def make_version(key, status, updated_day):
        return order(key, status=status, updated_at=updated_day and day(updated_day))

    history = [
        make_version("a", 2, 4),
        make_version("a", 3, 4),
        make_version("a", 4, None),
        make_version("a", 5, 1),
    ]
    history += [make_version("new", 6, 9), make_version("new", 7, 8)]
    batches = [write(1, *row) for row in enumerate(history)] * 2
    assert ask(
        ledger.stale_overwrites,
        order_ledger=[make_version("a", 1, 5)],
        order_batches=batches,
    ) == [
        (1, 0, "a", day(4), day(5), 2, 1, False),
        (1, 5, "new", day(8), day(9), 7, 6, True),
    ]


def test_partner_daily_summary(ask):
    def make_sale(key, status, amount, partner_id="P"):
        created_at = datetime(2025, 1, 2, 23, 59)
        return order(
            key, "A", status, amount, partner_id=partner_id, created_at=created_at
        )

    existing_orders = [
        make_sale("1", 1, "10"),
        make_sale("2", 1, None),
        make_sale("3", 0, "99"),
        make_sale("4", 1, "5"),
    ]
    batches = [
        write(1, 0, make_sale("4", 0, "5", None)),
        write(1, 1, make_sale("5", 1, "-2.50")),
    ]
    assert ask(
        ledger.partner_daily_summary,
        order_ledger=existing_orders,
        order_batches=batches,
    ) == [
        (date(2025, 1, 2), None, None, 1, 0, None, None, None, None),
        (date(2025, 1, 2), "P", None, 4, 3, Decimal("7.5"), Decimal("-2.5"), 10, 3.75),
    ]


def test_upsert_customers(ask):
    june = datetime(2025, 6, 1)
    existing_stats = [
        {"customer_code": code, "total_orders": 99, "maxamount": 9}
        for code in (None, "old")
    ]
    orders = [
        order("1", None, 0, updated_at=june),
        order("2", None, 0, updated_at=day(1)),
    ]
    orders += [
        order("3", "old", updated_at=day(1)),
        order("4", "new", 1, "4", updated_at=june),
    ]
    tables = {
        "customer_stats": existing_stats,
        "order_ledger": [*orders, order("5", "undated")],
    }
    columns = ("customer_code", "total_orders", "maxamount", "action")
    assert ask(customers.upsert_customers, *columns, **tables) == [
        (None, 2, None, "replaced"),
        ("new", 1, 4, "inserted"),
        ("old", 99, 9, "kept"),
    ]


def test_misfiled_receipts(ask):
    order_ids = ["fine", "gone", "moved", "moved", "relinked"]
    registry = [
        registration(key, receipt_path=path("A", f"{key}_receipt.dat"))
        for key in order_ids
    ]
    orders = [
        order("fine"),
        order("moved", None),
        order("relinked", document_url="http://h/x.pdf"),
    ]
    tables = {"receipt_registry": registry, "order_ledger": orders}
    assert ask(receipts.misfiled_receipts, "reason", "expected_path", **tables) == [
        ("file_name", path("A", "relinked_receipt.pdf")),
        ("folder", path("None", "moved_receipt.dat")),
        ("order_gone", None),
    ]


def test_receipt_content_check(ask):
    contents = {
        "a.pdf": b"%PDF-1",
        "b.pdf": b"%PDF",
        "c.pdf": b"<html>",
        "d.PDF": b"",
        "e": None,
    }
    files = [
        make_receipt_file(path("x.y", name), content)
        for name, content in contents.items()
    ]
    assert ask(receipts.receipt_content_check, receipt_files=files) == [
        ("", "unreadable", 1, 0, 0),
        (".PDF", "empty", 1, 0, 0),
        (".pdf", "markup", 1, 6, 6),
        (".pdf", "pdf", 2, 10, 6),
    ]


def test_customer_receipt_coverage(ask):
    orders = [
        order("filed", "A", 1, "1"),
        order("failing", "A", 1, "2.50"),
        order("free", "A", 1),
    ]
    assert ask(
        receipts.customer_receipt_coverage,
        order_ledger=[*orders, order("open", None, 0, "8")],
        receipt_registry=[registration("filed", customer_code="B")] * 2,
        failed_downloads=keys("filed", "failing", "unknown"),
    ) == [(None, 1, 0, 0, 1, 0, 0), ("A", 3, 1, 1, 1, 2, Decimal("2.5"))]


def test_receipt_retry_rounds(ask):
    quick_url = "http://h/quick"
    slow_url = "http://h/slow"
    orders = [
        order("quick", document_url=quick_url),
        order("slow", document_url=slow_url),
    ]
    assert ask(
        receipts.receipt_retry_rounds,
        order_ledger=[*orders, order("no link"), order("done")],
        receipt_registry=[registration("done")],
        failed_downloads=keys("no link", "unknown"),
        receipt_responses=[
            make_response(quick_url, 1),
            make_response(slow_url, 1, 503),
            make_response(slow_url, 3),
        ],
    ) == [(1, 3, 1, 1, 0, 1, 2, 3), (3, 2, 0, 0, 1, 1, 1, 2)]
