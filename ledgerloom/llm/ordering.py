"""Distributed prefix sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgerloom.llm.tables import temp_column_name
from ledgerloom.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    group: Column,
    piece: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value`` within each ``group``.

    ``piece`` splits each group into buckets and must be non-decreasing along ``order``. Each bucket
    is a separate window partition, offset by the pre-aggregated totals of the preceding buckets.
    ``df`` is read twice. Null is a regular group, and tied rows are accumulated one at a time.
    """
    key_col = temp_column_name("piece")
    offset_col = temp_column_name("start")
    keyed_df = df.withColumn(
        key_col, struct(group.alias("group"), piece.alias("piece"))
    )
    totals_df = keyed_df.groupBy(key_col).agg(F.sum(value).alias("total"))
    group_window = Window.partitionBy(f"{key_col}.group").orderBy(f"{key_col}.piece")
    offsets_df = totals_df.select(
        key_col, _sum_preceding(col("total"), group_window).alias(offset_col)
    )
    local_sum = _sum_preceding(value, Window.partitionBy(key_col).orderBy(*order))
    return (
        keyed_df.join(offsets_df, key_col)
        .withColumn(output_col, col(offset_col) + local_sum)
        .drop(key_col, offset_col)
    )


def hash_bucket(spark: SparkSession, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its top bits, in order, with 2+ buckets per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_col, 63 - num_partitions.bit_length())


def with_range_bucket(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a ``piece`` bucket id for any sort order, using range partitioning.

    The result is materialized because Spark resamples the range boundaries on every action.
    """
    bucketed_df = df.repartitionByRange(*order).withColumn(
        "piece", spark_partition_id()
    )
    return materialize(bucketed_df, "ranges")


def _sum_preceding(value: Column, window: Window) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_window), lit(0))
