"""Customer segmentation by order count, completion rate and average payment amount.

Each customer is a vector of three standardized features; missing or constant features are set to 0.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    ln,
    stddev_pop,
    when,
    zeroifnull,
)

from ledgerloom.session import run_concurrently
from ledgerloom.sources.folder import Folder, Location

SEGMENTS = 5

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
_SEEDS = (1, 2, 3, 4)
_MIN_STDDEV = 1e-12
_MODEL_FILE = "segments.json"


@dataclass(frozen=True)
class SegmentationModel:
    """The mean and standard deviation of each feature, and the centroid of each segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, summary: DataFrame, num_segments: int = SEGMENTS) -> SegmentationModel:
        """Cluster a customer summary. It is scanned several times, so materialize it first."""
        means, stddevs = summary.agg(
            array(*(zeroifnull(avg(feature)) for feature in _build_features())),
            array(*(zeroifnull(stddev_pop(feature)) for feature in _build_features())),
        ).first()
        if max(stddevs) <= _MIN_STDDEV:
            # Spark's k-means fails when there is at most one distinct point.
            return cls(means, stddevs, [[0.0] * len(means)])

        points = summary.select(
            array(*_standardize_features(means, stddevs)).alias("features")
        )
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01) for seed in _SEEDS
        ]
        models = run_concurrently(
            summary.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        best = min(models, key=lambda model: model.summary.trainingCost)
        return cls(
            means, stddevs, sorted(centre.tolist() for centre in best.clusterCenters())
        )

    def assign(self, summary: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the centroid nearest to each customer."""
        point = _standardize_features(self.means, self.deviations)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        nearest_idx = array_position(distances, array_min(distances)) - 1
        return summary.withColumn("segment", nearest_idx.cast("int"))

    def save(self, spark: SparkSession, location: Location) -> None:
        """Save the scaling parameters and centroids. Fail if ``location`` already has a model."""
        content = json.dumps(asdict(self), indent=1).encode()
        if not Folder.at(spark, location).write(_MODEL_FILE, content, replace=False):
            raise FileExistsError(f"{location} already holds a segmentation")

    @classmethod
    def load(cls, spark: SparkSession, location: Location) -> SegmentationModel:
        """Load a saved segmentation model."""
        return cls(**json.loads(Folder.at(spark, location).read(_MODEL_FILE)))


def _build_features() -> list[Column]:
    return [
        ln("total_orders"),
        col("completed_orders") / col("total_orders"),
        when(col("avgamount") > 0, ln("avgamount")),
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        zeroifnull((feature - mean) / stddev) if stddev > _MIN_STDDEV else lit(0.0)
        for feature, mean, stddev in zip(_build_features(), means, stddevs)
    ]
