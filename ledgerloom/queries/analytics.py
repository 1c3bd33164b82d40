"""Approximate aggregations and machine learning queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from ledgerloom.functions.orders import timestamp_ntz_literal
from ledgerloom.models import completion, retries
from ledgerloom.models.segments import SegmentationModel
from ledgerloom.operators import estimates
from ledgerloom.operators.customers import summarize
from ledgerloom.schemas import CUSTOMER_KEY
from ledgerloom.scratch import materialize, new_scratch_folder
from ledgerloom.sources.dataset import Dataset

SCORE_ORDERS_FROM = datetime(2025, 6, 1)
SCORE_RETRIES_FROM = datetime(2025, 6, 15)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per partner and month, and per partner overall."""
    return estimates.estimate_active_customers(Dataset(spark, data_dir)["order_ledger"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of completed payments per payment method."""
    return estimates.estimate_amount_quantiles(Dataset(spark, data_dir)["order_ledger"])


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent customers in the feed, which cause the most summary refreshes."""
    return estimates.find_hot_customers(Dataset(spark, data_dir)["order_batches"])


def approx_receipt_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from order creation to receipt registration per partner."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_receipt_delays(
        dataset["order_ledger"], dataset["receipt_registry"]
    )


def order_completion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SCORE_ORDERS_FROM,
    model_location: str | None = None,
) -> DataFrame:
    """Train on orders created before ``cutoff``, save the model and score later orders."""
    ledger = Dataset(spark, data_dir)["order_ledger"]
    is_before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    location = model_location or new_scratch_folder(spark, "completion-model")
    model = completion.train(ledger.filter(is_before_cutoff), location)
    return completion.score(model, ledger.filter(~is_before_cutoff))


def retry_success_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SCORE_RETRIES_FROM,
    model_location: str | None = None,
) -> DataFrame:
    """Train on retries made before ``cutoff``, save the model and score later failures."""
    attempts = Dataset(spark, data_dir)["download_attempts"]
    failures = materialize(retries.build_failure_examples(attempts), "failed-attempts")
    model = retries.train(
        failures, cutoff, model_location or new_scratch_folder(spark, "retry-model")
    )
    return retries.score(
        model, failures.filter(col("attempted_at") >= timestamp_ntz_literal(cutoff))
    )


def customer_segments(
    spark: SparkSession, data_dir: str, model_location: str | None = None
) -> DataFrame:
    """Cluster customers into five segments and save the centroids and scaling parameters."""
    orders = Dataset(spark, data_dir)["order_ledger"].filter(isnotnull(CUSTOMER_KEY))
    input_cols = (CUSTOMER_KEY, "total_orders", "completed_orders", "avgamount")
    summary = materialize(summarize(orders).select(*input_cols), "customers")
    model = SegmentationModel.fit(summary)
    model.save(spark, model_location or new_scratch_folder(spark, "segments"))
    return model.assign(summary)
