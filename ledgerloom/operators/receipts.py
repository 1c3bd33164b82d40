"""Select orders that need a receipt and query the receipt registry.

The registry is append-only and may contain any number of rows per order, so it is deduplicated by
order key before every join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from ledgerloom.functions.orders import timestamp_ntz_literal, is_completed
from ledgerloom.operators.keyed import get_distinct_order_keys, with_membership
from ledgerloom.schemas import (
    CUSTOMER_KEY,
    MONEY_TOTAL,
    ORDER_KEY,
    RECEIPT_WORK,
    REGISTRY,
)

# Ties between an order's latest registry rows are broken by these columns, ascending, nulls last.
_TIE_BREAKERS = ("md5_hash", "receipt_path", "transaction_id", "customer_code")


def get_pending_orders(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the orders without a registered receipt, regardless of status or document URL."""
    return ledger.select(*RECEIPT_WORK.names).join(
        get_distinct_order_keys(registry), ORDER_KEY, "left_anti"
    )


def get_retry_candidates(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the orders in ``failures``, with their current document URL."""
    return ledger.select(*RECEIPT_WORK.names).join(failures, ORDER_KEY, "left_semi")


def with_receipt_state(
    ledger: DataFrame, registry: DataFrame, failures: DataFrame
) -> DataFrame:
    """Add the boolean columns ``registered`` and ``failing`` to each order."""
    return with_membership(
        with_membership(ledger, registry, "registered"), failures, "failing"
    )


def get_orders_to_download(
    ledger: DataFrame, registry: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return pending or failing orders with their state. An order that is both appears once."""
    orders = with_receipt_state(ledger.select(*RECEIPT_WORK.names), registry, failures)
    return orders.filter("failing OR NOT registered")


def build_new_registrations(attempts: DataFrame) -> DataFrame:
    """Build a registry row for each saved receipt whose order is not yet registered."""
    new_receipts = attempts.filter("outcome = 'ok' AND NOT registered")
    return new_receipts.withColumnRenamed("attempted_at", "added_at").select(
        *REGISTRY.names
    )


def deduplicate_by_order(registry: DataFrame) -> DataFrame:
    """Return each order's latest registry row (its current file) and its row count, ``copies``."""
    age = timestamp_ntz_literal(datetime(1970, 1, 1)) - col("added_at")
    tie_breakers = [
        sort_key for name in _TIE_BREAKERS for sort_key in (isnull(name), name)
    ]
    latest = min_by(struct(*REGISTRY.names), struct(age, *tie_breakers))
    grouped = registry.groupBy(ORDER_KEY).agg(
        latest.alias("kept"), count("*").alias("copies")
    )
    return grouped.select("kept.*", "copies")


def summarize_coverage(
    ledger: DataFrame, registry: DataFrame, failures: DataFrame
) -> DataFrame:
    """Count each customer's orders by receipt state and sum completed payments with no receipt."""
    is_registered = col("registered")
    is_failing = col("failing")
    is_undocumented = ~is_registered & is_completed()
    amount = F.sum(when(is_undocumented, col("payment_amount")))
    return (
        with_receipt_state(ledger, registry, failures)
        .groupBy(CUSTOMER_KEY)
        .agg(
            count("*").alias("total_orders"),
            count_if(is_registered).alias("with_receipt"),
            count_if(~is_registered & is_failing).alias("failing"),
            count_if(~is_registered & ~is_failing).alias("waiting"),
            count_if(is_undocumented).alias("undocumented_orders"),
            coalesce(amount, lit(0)).cast(MONEY_TOTAL).alias("undocumented_amount"),
        )
    )


def summarize_backlog(pending_orders: DataFrame) -> DataFrame:
    """Summarize pending orders per customer: total, count with no URL and oldest ``created_at``."""
    return pending_orders.groupBy(CUSTOMER_KEY).agg(
        count("*").alias("pending_orders"),
        count_if(~col("has_link")).alias("without_url"),
        F.min("created_at").alias("oldest_created_at"),
    )
