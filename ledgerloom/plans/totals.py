"""Collect write metrics for job logs without a second scan of the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Named aggregates that Spark computes through an ``Observation`` during a write."""

    def __init__(self, **aggregates: Column):
        self._aggregates = aggregates
        self._observation = Observation()

    def of(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. Its first action collects the metrics."""
        metric_exprs = [
            aggregate.alias(name) for name, aggregate in self._aggregates.items()
        ]
        return df.observe(self._observation, *metric_exprs)

    def values(self) -> dict[str, int]:
        """Return the metrics once the first action completes. Values are 0 for empty input."""
        metrics = self._observation.get
        return {name: metrics.get(name) or 0 for name in self._aggregates}
