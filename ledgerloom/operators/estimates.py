"""Approximate aggregations using mergeable sketches.

Each task reduces its rows to one bounded-size sketch per group, so shuffle size does not grow with
group size, even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    trunc,
    when,
    xxhash64,
    year,
)

from ledgerloom.functions.orders import is_completed
from ledgerloom.operators.skew import merge_group_key
from ledgerloom.schemas import CUSTOMER_KEY, LONG, MONEY, ORDER_KEY

# HyperLogLog with 2^13 registers has a standard error of about 1.1%.
_HLL_PRECISION = 13
# KLL sketches of these sizes keep the rank error below about 0.04% and 0.15%.
_AMOUNT_SKETCH_SIZE = 8192
_DELAY_SKETCH_SIZE = 2048
# A frequent-items sketch with this many counters has an error below 0.03% of the total row count.
_TRACKED_CUSTOMERS = 10_000

ALL_PERIODS = "all"


def estimate_active_customers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct customers per partner and month, and per partner over ``all`` months."""
    # Hash the key first: the sketch ignores empty strings, but "" is a valid customer code.
    customer_hash = when(isnotnull(CUSTOMER_KEY), xxhash64(CUSTOMER_KEY))
    monthly = (
        ledger.filter(isnotnull("created_at"))
        .groupBy(
            "partner_id", trunc(col("created_at").cast("date"), "month").alias("month")
        )
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(customer_hash, _HLL_PRECISION).alias("sketch"),
        )
    )
    month = format_string("%04d-%02d", year("month"), F.month("month"))
    return (
        monthly.withColumn("period", explode(array(month, lit(ALL_PERIODS))))
        .groupBy("partner_id", "period")
        .agg(
            F.sum("orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of completed payments per payment method.

    The sketch stores integer cents, so every result is an actual payment amount.
    """
    cents = (col("payment_amount") * 100).cast(LONG)
    payments = ledger.filter(is_completed() & isnotnull("payment_amount"))
    sketches = _build_quantile_sketches(
        payments, "payment_method_id", cents, _AMOUNT_SKETCH_SIZE
    )
    amounts = [
        (_percentile(rank).cast("decimal(20,0)") / 100).cast(MONEY).alias(f"p{rank}")
        for rank in (50, 90, 99)
    ]
    return sketches.select("payment_method_id", col("rows").alias("payments"), *amounts)


def estimate_receipt_delays(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate per-partner percentiles of seconds from order to first receipt registration."""
    first_receipts = registry.groupBy(ORDER_KEY).agg(
        F.min("added_at").alias("added_at")
    )
    seconds = (col("added_at") - col("created_at")).cast(LONG)
    with_receipts = ledger.filter(isnotnull("created_at")).join(
        first_receipts, ORDER_KEY
    )
    sketches = _build_quantile_sketches(
        with_receipts, "partner_id", seconds, _DELAY_SKETCH_SIZE
    )
    delays = [_percentile(rank).alias(f"p{rank}_seconds") for rank in (50, 95)]
    return sketches.select(
        "partner_id",
        col("rows").alias("receipts"),
        *delays,
        col("max").alias("max_seconds"),
    )


def find_hot_customers(batches: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Estimate write counts for the customers with about ``min_share`` or more of all writes."""
    num_counters = lit(_TRACKED_CUSTOMERS)
    top_k = call_function("approx_top_k", col(CUSTOMER_KEY), num_counters, num_counters)
    writes = batches.filter(isnotnull(CUSTOMER_KEY))
    return (
        writes.select(CUSTOMER_KEY, merge_group_key())
        .groupBy("_merger")
        .agg(top_k.alias("frequent"))
        .select(inline("frequent").alias(CUSTOMER_KEY, "writes"))
        .groupBy(CUSTOMER_KEY)
        .agg(F.sum("writes").alias("writes"))
        .withColumn("all_writes", writes.agg(count("*")).scalar())
        .filter(col("writes") >= col("all_writes") * min_share)
    )


def _build_quantile_sketches(
    df: DataFrame, group_col: str, value: Column, size: int
) -> DataFrame:
    """Return each group's count as ``rows``, plus the ``max`` and KLL ``sketch`` of an integer."""
    return (
        df.select(group_col, value.alias("value"), merge_group_key())
        .groupBy(group_col, "_merger")
        .agg(
            count("*").alias("rows"),
            F.max("value").alias("max"),
            kll_sketch_agg_bigint("value", size).alias("sketch"),
        )
        .groupBy(group_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.max("max").alias("max"),
            call_function("kll_merge_agg_bigint", col("sketch"), lit(size)).alias(
                "sketch"
            ),
        )
    )


def _percentile(rank: int) -> Column:
    return kll_sketch_get_quantile_bigint("sketch", lit(rank / 100))
