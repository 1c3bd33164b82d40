"""A binary classifier over categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from ledgerloom.scratch import temporary_table
from ledgerloom.sources.folder import Folder, Location

_HASH_BUCKETS = 1 << 15
# L2 regularization strength, expressed as a number of examples.
_SHRINKAGE = 2.0


def to_category(value: Column) -> Column:
    """Convert a value to a categorical string feature, with a separate category for null."""
    return coalesce(concat(lit("="), value.cast("string")), lit("missing"))


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, location: Location
) -> LogisticRegressionModel:
    """Fit a logistic regression on a boolean ``label_col`` and save it to an unused ``location``.

    Examples with identical features and label are pre-aggregated into one weighted row. The model
    is the same, but the examples are read once instead of once per iteration. The saved model is
    reloaded and returned, because the fitted one would serialize its training summary and the
    Spark session into every task.
    """
    spark = examples.sparkSession
    counts = examples.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    # Add-one smoothing keeps the fit defined when one of the two classes is absent.
    prior = spark.range(0, 2, 1, 1).selectExpr("double(id) AS label", "1 AS count")
    smoothed = counts.unionByName(prior, allowMissingColumns=True)
    with temporary_table(smoothed, "examples") as weighted:
        total_weight = weighted.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_SHRINKAGE / total_weight,
            standardization=False,
            tol=1e-4,
        )
        estimator.fit(_hash_features(weighted, feature_cols)).save(
            Folder.at(spark, location).uri
        )
    return load(spark, location)


def score(
    model: LogisticRegressionModel, df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the positive-class ``probability``. Categories unseen in training have no effect."""
    scored = model.transform(_hash_features(df, feature_cols))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def load(spark: SparkSession, location: Location) -> LogisticRegressionModel:
    """Load a saved model."""
    return LogisticRegressionModel.load(Folder.at(spark, location).uri)


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    return hasher.transform(df)
