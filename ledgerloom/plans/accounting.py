"""End-to-end pipeline: load snapshots, refresh the summary, then collect receipts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, zeroifnull

from ledgerloom import schemas
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.plans.importer import load_landing
from ledgerloom.plans.layout import Layout
from ledgerloom.plans.summary import CUSTOMERS, refresh_summary
from ledgerloom.schemas import CUSTOMER_KEY
from ledgerloom.sources.transport import HTTP, Transport


def run_accounting(
    spark: SparkSession,
    layout: Layout,
    transport: Transport = HTTP,
    now: datetime | None = None,
) -> DataFrame:
    """Load the landed snapshots, refresh the summary and collect the missing receipts.

    Returns the summary with each customer's order count broken down into ``had_receipt``,
    ``new_receipts`` and ``failed_receipts``.
    """
    load_landing(spark, layout.landing, layout.ledger)
    summary = refresh_summary(spark, layout.ledger, layout.summary)
    collector = layout.collector(spark, transport)
    collector.run_cycle(now)

    is_success = col("outcome") == "ok"
    attempt_counts_df = (
        collector.last_attempts()
        .filter("NOT registered")
        .groupBy(CUSTOMER_KEY)
        .agg(count_if(is_success).alias("new"), count_if(~is_success).alias("failed"))
    )
    new_count = zeroifnull("new")
    failed_count = zeroifnull("failed")
    return join_null_safe(
        summary.read(CUSTOMERS), attempt_counts_df, [CUSTOMER_KEY], "left"
    ).select(
        *schemas.SUMMARY.names,
        (col("total_orders") - new_count - failed_count).alias("had_receipt"),
        new_count.alias("new_receipts"),
        failed_count.alias("failed_receipts"),
    )
