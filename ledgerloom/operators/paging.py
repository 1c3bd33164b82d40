"""Apply the order API's filtering and cursor pagination to the ledger.

A request body looks like ``{"filter": {"payment_method_id": "11"}, "limit": {"last_id": 0}}``. The
API returns one page of the latest matching orders whose numeric id is below ``last_id``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from ledgerloom.functions.json_values import is_object, is_string, to_text
from ledgerloom.functions.orders import numeric_transaction_id
from ledgerloom.operators.parsing import document_as, with_parsed_json
from ledgerloom.operators.sequences import Sequences
from ledgerloom.operators.skew import broadcast_if_small, merge_group_key
from ledgerloom.schemas import LONG, ORDER_KEY, REQUESTS

PAGE_SIZE = 512
NO_CURSOR = 0

_ANY_METHOD = "*"


def build_latest_page_requests(
    spark: SparkSession, payment_methods: Sequence[str] = ()
) -> DataFrame:
    """Build requests for the latest page: one unfiltered, plus one per payment method."""
    limit = {"last_id": NO_CURSOR, "max_results": PAGE_SIZE, "descending": True}
    bodies = [{"filter": {}, "sort": {}, "limit": limit}] + [
        {
            "filter": {"payment_method_id": method},
            "sort": {"is_valid": True},
            "limit": limit,
        }
        for method in payment_methods
    ]
    return spark.createDataFrame(
        list(enumerate(map(json.dumps, bodies), start=1)), REQUESTS
    )


def select_orders(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each order to the ``request_id`` and ``last_id`` of every request filter it matches.

    Each order gets two join keys, its payment method and a wildcard, so matching takes one
    equi-join over a single scan of the ledger.
    """
    join_keys = array(lit(_ANY_METHOD), concat(lit("="), "payment_method_id"))
    exploded = ledger.withColumn("_selector", explode(join_keys))
    return exploded.join(
        broadcast_if_small(_parse_request_filters(requests)), "_selector"
    ).drop("_selector")


def get_latest_pages(
    requests: DataFrame,
    ledger: DataFrame,
    page_size: int = PAGE_SIZE,
    sort_by: Sequence[Column] = (),
) -> DataFrame:
    """Return each request's page, ranked by ``sort_by``, then newest first (1-based ``page_pos``)."""
    orders = ledger.withColumn("_id", numeric_transaction_id()).filter(isnotnull("_id"))
    candidates = select_orders(requests, orders).filter(
        "last_id IS NULL OR _id < last_id"
    )
    # Each scan task keeps one page per request; these partial results are merged in two stages.
    candidates = candidates.select("*", merge_group_key())
    for partition_columns in (["request_id", "_merger"], ["request_id"]):
        window = Window.partitionBy(*partition_columns).orderBy(
            *sort_by, desc("_id"), ORDER_KEY
        )
        ranked = candidates.withColumn("page_pos", row_number().over(window))
        candidates = ranked.filter(col("page_pos") <= page_size)
    return candidates.drop("_id", "_merger")


def plan_pages(ledger: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split each payment method's history into pages and compute the cursor for each page.

    Precomputing the cursors lets a backfill fetch the pages in parallel.
    """
    method_column = "payment_method_id"
    orders = ledger.select(
        method_column, (-numeric_transaction_id()).alias("age")
    ).filter(isnotnull("age"))
    id_counts = orders.groupBy(method_column, "age").count()
    sequences = Sequences(orders, method_column, ["age"], distinct=True)
    ranked = sequences.line_up(id_counts, counts={"rank": lit(True)})
    # A page's cursor is the id preceding its first row, i.e. the lowest id of the previous page.
    cursor = when((col("rank") - 1) % page_size == 0, -col("previous.age"))
    return ranked.groupBy(
        method_column, expr(f"(rank - 1) DIV {page_size} + 1").alias("page_no")
    ).agg(
        coalesce(F.max(cursor), lit(NO_CURSOR)).alias("last_id"),
        (-F.min("age")).alias("highest_id"),
        (-F.max("age")).alias("lowest_id"),
        F.sum("count").alias("order_count"),
    )


def _parse_request_filters(requests: DataFrame) -> DataFrame:
    method = to_text(document_as("variant", "filter.payment_method_id"))
    cursor = document_as("variant", "limit.last_id")
    is_valid_cursor = ~is_string(cursor) & to_text(cursor).rlike(r"\A[1-9]\d*\z")
    return (
        with_parsed_json(requests, "body")
        .filter(is_object(document_as("variant")))
        .select(
            "request_id",
            coalesce(concat(lit("="), method), lit(_ANY_METHOD)).alias("_selector"),
            when(is_valid_cursor, cursor.try_cast(LONG)).alias("last_id"),
        )
    )
