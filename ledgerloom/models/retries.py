"""Predict whether a failed download's next retry will succeed, from the order's attempt history."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, floor, isnull, least, lit, log2, when

from ledgerloom.functions.orders import timestamp_ntz_literal
from ledgerloom.models import classifier
from ledgerloom.operators.failures import ATTEMPT_ORDER
from ledgerloom.operators.sequences import Sequences
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.sources.folder import Location

_FEATURES = ("error_kind", "trend", "failure_band")

# Beyond 2^4 failures, a higher count adds no predictive signal.
_MAX_FAILURE_BAND = 4


def build_failure_examples(attempts: DataFrame) -> DataFrame:
    """Return distinct failed attempts with features and a ``next_ok`` label (null if no retry)."""
    history = Sequences(attempts, ORDER_KEY, ATTEMPT_ORDER).line_up(
        attempts.drop("document_url"),
        previous=["ok", "error"],
        following=["ok", "attempted_at"],
        counts={"failures": ~col("ok")},
    )
    trend = (
        when(isnull("previous"), "first_attempt")
        .when(col("previous.ok"), "worked_before")
        .when(equal_null("error", "previous.error"), "same_error")
        .otherwise("other_error")
    )
    failure_band = least(floor(log2("failures")), lit(_MAX_FAILURE_BAND))
    return history.filter("NOT ok").select(
        ORDER_KEY,
        "attempt",
        "attempted_at",
        col("following.ok").alias("next_ok"),
        col("following.attempted_at").alias("next_attempted_at"),
        classifier.to_category(col("error")).alias("error_kind"),
        trend.alias("trend"),
        classifier.to_category(failure_band).alias("failure_band"),
    )


def train(
    examples: DataFrame, until: datetime, location: Location
) -> LogisticRegressionModel:
    """Train and save a model on :func:`build_failure_examples` rows retried before ``until``."""
    cutoff = timestamp_ntz_literal(until)
    labelled = examples.filter(
        (col("attempted_at") < cutoff) & (col("next_attempted_at") < cutoff)
    )
    return classifier.train(labelled, _FEATURES, "next_ok", location)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return the retry success ``probability`` for each :func:`build_failure_examples` row."""
    scored = classifier.score(model, examples, _FEATURES)
    return scored.select(ORDER_KEY, "attempt", "next_ok", "probability")
