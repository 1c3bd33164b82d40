"""Tests for API filtering and cursor pagination over the ledger."""

import json

from pyspark.sql.functions import col

from ledgerloom.operators import paging
from ledgerloom.schemas import LEDGER, REQUESTS
from tests.builders import make_df, order, values


def ledger(spark, *rows):
    orders = [
        order(key, transaction_id=id_, payment_method_id=method)
        for key, id_, method in rows
    ]
    return make_df(spark, LEDGER, orders)


def requests(spark, *bodies):
    payloads = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    rows = [
        {"request_id": id_, "body": payload}
        for id_, payload in enumerate(payloads, start=1)
    ]
    return make_df(spark, REQUESTS, rows)


def test_filters_by_payment_method_and_ignores_invalid_requests(spark):
    orders = ledger(
        spark, ("a", "1", None), ("b", "2", ""), ("c", "3", "7"), ("d", "4", "*")
    )
    filters = [
        {"filter": {"payment_method_id": method}} for method in (None, "", 7, "*")
    ]

    selected = paging.select_orders(requests(spark, *filters, "[]", "no JSON"), orders)

    expected = [(1, "a"), (1, "b"), (1, "c"), (1, "d"), (2, "b"), (3, "c"), (4, "d")]
    assert values(selected, "request_id", "partner_order_id") == expected


def test_pages_sort_ids_numerically_below_cursor(spark):
    ids = {
        "a": "9",
        "b": "010",
        "c": "10",
        "d": "11",
        "e": "12\n",
        "f": "1" * 19,
        "g": None,
    }
    orders = ledger(spark, *((key, id_, "x") for key, id_ in ids.items()))
    cursors = [{"limit": {"last_id": cursor}} for cursor in (0, 11, "10")]

    pages = paging.get_latest_pages(requests(spark, *cursors), orders, page_size=2)

    actual = values(pages, "request_id", "page_pos", "partner_order_id")
    assert actual == [
        (1, 1, "d"),
        (1, 2, "b"),
        (2, 1, "b"),
        (2, 2, "c"),
        (3, 1, "d"),
        (3, 2, "b"),
    ]


def test_pages_support_custom_sort_priority(spark):
    orders = ledger(
        spark, ("a", "1", "x"), ("b", "2", "x"), ("c", "3", "y"), ("d", "4", "y")
    )
    pages = paging.get_latest_pages(
        requests(spark, {}), orders, 3, [col("payment_method_id")]
    )
    assert values(pages, "page_pos", "partner_order_id") == [
        (1, "b"),
        (2, "a"),
        (3, "d"),
    ]


def test_page_plan_keeps_duplicate_transaction_ids_on_one_page(spark):
    rows = [(str(pos), id_, None) for pos, id_ in enumerate(["5", "4", "04", "0", "x"])]
    assert values(
        paging.plan_pages(ledger(spark, *rows, ("z", "3", "")), page_size=2)
    ) == [
        (None, 1, 0, 5, 4, 3),
        (None, 2, 4, 0, 0, 1),
        ("", 1, 0, 3, 3, 1),
    ]


def test_default_requests_cover_all_orders_and_each_payment_method(spark):
    orders = ledger(spark, ("a", "1", "11"), ("b", "2", "12"))
    pages = paging.get_latest_pages(
        paging.build_latest_page_requests(spark, ["12"]), orders
    )
    assert values(pages, "request_id", "partner_order_id") == [
        (1, "a"),
        (1, "b"),
        (2, "b"),
    ]
