"""Helpers for reading corpus tables and replicating rows from a metadata-only sampling plan."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_json

SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_texts(
    spark: SparkSession, folder: str, name: str = "documents", key_col: str = "doc_id"
) -> DataFrame:
    """Read a text table, repartitioning small inputs for parallelism.

    Text is expensive to process for its size, so a small table with fewer files than cores is
    repartitioned by ``key_col``. Large tables are never shuffled here.
    """
    df = read_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    files = spark.read.format("binaryFile").load(f"{folder}/{name}.parquet")
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    return (
        df.repartition(num_cores, key_col) if total_bytes <= SMALL_TABLE_BYTES else df
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**18}"


def replicate_rows(df: DataFrame, row_key: Column, plan: DataFrame) -> DataFrame:
    """Replicate rows of ``df`` according to ``plan(identity, copies)``, dropping unmatched rows.

    Rows with the same ``row_key`` are interchangeable: one is kept and their copy counts are summed.
    Both sides are first reduced to one row per key, so texts are shuffled once and without skew.
    """
    key_col = temp_column_name("identity")
    copies_col = temp_column_name("copies")
    # Join on a JSON string: with a struct key, the join would not reuse the deduplication shuffle.
    copy_counts = plan.groupBy(to_json("identity").alias(key_col)).agg(
        F.sum("copies").alias(copies_col)
    )
    deduplicated = df.withColumn(key_col, to_json(row_key)).dropDuplicates([key_col])
    joined = deduplicated.join(copy_counts.filter(col(copies_col) > 0), key_col)
    return joined.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        key_col, copies_col
    )
