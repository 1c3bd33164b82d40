"""Exact accounting reports over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
)

from ledgerloom.functions.orders import completed_amount, exact_mean, is_completed
from ledgerloom.schemas import CUSTOMER_KEY, ORDER_KEY


def daily_settlement(ledger: DataFrame) -> DataFrame:
    """Aggregate orders and completed payments by creation date, partner and payment method."""
    amount = completed_amount()
    order_date = col("created_at").cast("date").alias("order_date")
    return ledger.groupBy(order_date, "partner_id", "payment_method_id").agg(
        count("*").alias("total_orders"),
        count_if(is_completed()).alias("completed_orders"),
        F.sum(amount).alias("completed_amount"),
        F.min(amount).alias("minamount"),
        F.max(amount).alias("maxamount"),
        exact_mean(amount).alias("avgamount"),
    )


def shared_transactions(ledger: DataFrame) -> DataFrame:
    """Find transactions with multiple order keys, which the summary counts more than once."""
    return (
        ledger.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            count("*").alias("order_count"),
            count_if(is_completed()).alias("completed_orders"),
            # Wrap the customer code in a struct so that null counts as one distinct customer.
            count_distinct(struct(CUSTOMER_KEY)).alias("customers"),
            F.sum(completed_amount()).alias("completed_amount"),
            F.min(ORDER_KEY).alias("first_order_id"),
            F.max(ORDER_KEY).alias("last_order_id"),
        )
        .filter("order_count > 1")
    )
