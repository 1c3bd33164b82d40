"""Transformations for the failure set and the download attempt log.

An order's attempts are applied in ascending ``attempt`` order, regardless of timestamp; duplicate
log rows count once. Dead links are retried forever, so the log may be heavily skewed to one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from ledgerloom.functions.outcomes import classify_attempt
from ledgerloom.operators.keyed import get_latest_per_key
from ledgerloom.operators.sequences import Sequences
from ledgerloom.schemas import ORDER_KEY

ATTEMPT_ORDER = ("attempt",)

# Labels of the attempts that move an order into or out of the failure set.
STATE_CHANGES = ("first_failure", "recovered")


def next_failure_set(failures: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the failure set after applying ``attempts``, with ``is_new`` and ``last_error``.

    An order's latest attempt determines its state. Orders with no attempts are unchanged.
    """
    latest_attempts = get_latest_per_key(attempts, [ORDER_KEY], ATTEMPT_ORDER)
    return (
        failures.select(ORDER_KEY, lit(True).alias("was_failing"))
        .join(latest_attempts, ORDER_KEY, "full")
        .filter("ok IS NOT TRUE")
        .selectExpr(ORDER_KEY, "was_failing IS NULL AS is_new", "error AS last_error")
    )


def label_attempts(attempts: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Add a ``label`` to each distinct attempt. Orders in ``failures`` are initially failing."""
    sequences = Sequences(attempts, ORDER_KEY, ATTEMPT_ORDER)
    states = attempts
    if failures is not None:
        initial_states = failures.select(ORDER_KEY, lit(False).alias("ok"))
        states = attempts.unionByName(initial_states, allowMissingColumns=True)
    label = classify_attempt(
        col("ok"), was_failing=col("previous.ok").eqNullSafe(False)
    )
    return (
        sequences.line_up(states, previous=["ok"])
        .filter(isnotnull("attempt"))
        .select(*attempts.columns, label.alias("label"))
    )


def get_alerts(attempts: DataFrame, failures: DataFrame) -> DataFrame:
    """Return the attempts where an order starts failing or recovers."""
    return (
        label_attempts(attempts.drop("document_url"), failures)
        .filter(col("label").isin(*STATE_CHANGES))
        .selectExpr(ORDER_KEY, "attempt", "attempted_at", "label AS alert", "error")
    )


def find_failure_episodes(attempts: DataFrame) -> DataFrame:
    """Return one row per run of consecutive failures, with its recovery time, if any."""
    sequences = Sequences(attempts, ORDER_KEY, ATTEMPT_ORDER)
    is_run_start = col("starts_run")
    is_run_end = col("ends_run")
    return (
        sequences.with_runs(
            attempts.drop("document_url"), "ok", following=["attempted_at"]
        )
        .filter("NOT ok")
        .groupBy(ORDER_KEY, "run_no")
        .agg(
            F.min("attempt").alias("first_attempt"),
            count("*").alias("failures"),
            F.max(when(is_run_start, col("attempted_at"))).alias("started_at"),
            F.max(when(is_run_start, col("error"))).alias("first_error"),
            F.max(when(is_run_end, col("error"))).alias("last_error"),
            F.max(when(is_run_end, col("following.attempted_at"))).alias(
                "recovered_at"
            ),
        )
        .drop("run_no")
    )


def summarize_order_progress(attempts: DataFrame) -> DataFrame:
    """Return each order's collector attempt count and the cycle and file of its first success."""
    is_success = col("outcome") == "ok"
    first_success = F.min(
        when(is_success, struct("cycle_no", "receipt_path", "md5_hash"))
    )
    return (
        attempts.groupBy(ORDER_KEY)
        .agg(count("*").alias("attempts"), first_success.alias("success"))
        .selectExpr(ORDER_KEY, "attempts", "success.*", "success IS NULL AS failing")
        .withColumnRenamed("cycle_no", "fetched_cycle")
    )


def summarize_cycle_progress(
    cycles: DataFrame, attempts: DataFrame, never_tried: DataFrame
) -> DataFrame:
    """Aggregate labelled ``attempts`` into outcome counts for each of the collector's ``cycles``.

    A cycle attempts every pending and failing order, so only its failures remain afterwards, plus
    the ids in ``never_tried``, which stay in the failure set because they have no matching order.
    """
    label = col("label")
    is_failure = col("outcome") != "ok"
    counts = attempts.groupBy("cycle_no").agg(
        count("*").alias("attempted"),
        count_if(label == "ok").alias("fresh_successes"),
        count_if(label == "first_failure").alias("first_failures"),
        count_if(label == "recovered").alias("recovered"),
        count_if(label == "repeat_failure").alias("repeat_failures"),
        count_if(is_failure & ~col("registered")).alias("pending_after"),
        count_if(is_failure).alias("failing_after"),
    )
    never_tried_count = never_tried.agg(count("*")).scalar()
    cycle_counts = cycles.join(counts, "cycle_no", "left").fillna(0)
    return cycle_counts.withColumn(
        "failing_after", col("failing_after") + never_tried_count
    )
