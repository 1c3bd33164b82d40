"""Tests for building and incrementally refreshing the customer summary."""

import random
from decimal import Decimal

import pytest
from ledgerloom.plans import summary
from ledgerloom.plans.ledger import delete_orders, merge_orders, init_ledger
from ledgerloom.plans.summary import CUSTOMERS
from ledgerloom.schemas import BATCHES, DELETES, LEDGER, SUMMARY
from tests.builders import day, make_df, keys, order, values, write

ORDER_ROWS = [
    order("1", "A", 1, "100.00", created_at=day(1), updated_at=day(5)),
    order("2", "A", 1, "50.50", created_at=day(2), updated_at=day(3)),
    order("3", "A", 0, "999.00", created_at=day(9), updated_at=day(10)),
    order("4", "A", 1, None, created_at=day(3), updated_at=day(4)),
    order("5", "B", 2, "20.00", created_at=day(4), updated_at=day(4)),
    order("6", "B", None, "30.00", created_at=day(6)),
    order("7", "C", 1, "0.00", created_at=day(7), updated_at=day(8)),
    order("8", None, 1, "5.00", created_at=day(2), updated_at=day(2)),
]
SUMMARY_ROWS = [
    (None, 1, 1, day(2), day(2), Decimal(5), Decimal(5), 5.0),
    ("A", 3, 4, day(5), day(9), Decimal("50.5"), Decimal(100), 75.25),
    ("B", 0, 2, None, day(6), None, None, None),
    ("C", 1, 1, day(8), day(7), Decimal(0), Decimal(0), 0.0),
]


@pytest.fixture
def books(spark, layout):
    """Build a ledger and summary from ``ORDER_ROWS``; return the session and both locations."""
    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, ORDER_ROWS))
    summary.build_summary(spark, layout.ledger, layout.summary)
    return spark, layout.ledger, layout.summary


def test_rebuild_overwrites_summary(books):
    assert values(summary.build_summary(*books).read(CUSTOMERS)) == SUMMARY_ROWS


def test_build_summary_raises_when_ledger_is_missing(spark, layout):
    with pytest.raises(FileNotFoundError):
        summary.build_summary(spark, layout.ledger, layout.summary)


def test_refresh_writes_only_affected_customers(spark, layout, books):
    batches = [write(1, 0, order("7", "D")), write(1, 1, order("9", None))]
    merge_orders(spark, layout.ledger, make_df(spark, BATCHES, batches))

    version = summary.refresh_summary(*books)

    columns = ["customer_code", "total_orders"]
    assert values(version.changes(CUSTOMERS, 1), *columns) == [
        (None, 2),
        ("C", None),
        ("D", 1),
    ]
    assert values(version.read(CUSTOMERS), *columns) == [
        (None, 2),
        ("A", 4),
        ("B", 2),
        ("D", 1),
    ]
    assert summary.refresh_summary(*books).number == version.number


def test_reads_are_consistent_between_ledger_and_summary_commits(spark, layout, books):
    delete_orders(spark, layout.ledger, make_df(spark, DELETES, keys("1", "3", "8")))

    orders, summary_df = summary.read_ledger_and_summary(*books)
    assert (orders.count(), values(summary_df)) == (8, SUMMARY_ROWS)

    summary.refresh_summary(*books)
    orders, summary_df = summary.read_ledger_and_summary(*books)
    updated_row = ("A", 2, 2, day(4), day(3), Decimal("50.5"), Decimal("50.5"), 50.5)
    assert (orders.count(), values(summary_df)) == (5, [updated_row, *SUMMARY_ROWS[2:]])
