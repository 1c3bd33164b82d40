"""Predict order completion using only the features available when an order is placed."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p

from ledgerloom.functions.orders import is_completed
from ledgerloom.models import classifier
from ledgerloom.schemas import ORDER_KEY
from ledgerloom.sources.folder import Location

_FEATURES = ("partner", "method", "amount_band")


def train(orders: DataFrame, location: Location) -> LogisticRegressionModel:
    """Train on orders whose outcome is known and save the model to ``location``."""
    return classifier.train(_build_examples(orders), _FEATURES, "completed", location)


def score(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    """Return each order's completion ``probability`` and its current ``completed`` flag."""
    scored = classifier.score(model, _build_examples(orders), _FEATURES)
    return scored.select(ORDER_KEY, "completed", "probability")


def _build_examples(orders: DataFrame) -> DataFrame:
    return orders.select(
        ORDER_KEY,
        is_completed().alias("completed"),
        classifier.to_category(col("partner_id")).alias("partner"),
        classifier.to_category(col("payment_method_id")).alias("method"),
        classifier.to_category(floor(log1p(F.abs("payment_amount")))).alias(
            "amount_band"
        ),
    )
