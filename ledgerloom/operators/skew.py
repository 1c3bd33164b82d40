"""Hot key detection and data skew mitigation.

A regular window shuffles all rows for a key to one task, so operators first count rows per key and
handle hot keys separately. Results never depend on which keys are classified as hot.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.operators.keyed import join_null_safe

HOT_KEY_ROWS_SETTING = "spark.ledgerloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 has under 0.1% of the rows, which a regular window can handle.
MAX_HOT_KEYS = 1_000
MAX_PIECES = 10_000
MAX_BROADCAST_BYTES = 8 << 20
MERGERS = 256


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values in column ``key``, and their total row count."""

    key: str
    hashes: tuple[int, ...] = ()
    rows: int = 0

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by row count, shuffling only key hashes after map-side aggregation."""
        counts_df = rows.groupBy(xxhash64(key).alias("hash")).agg(
            count("*").alias("rows")
        )
        candidates_df = counts_df.filter(col("rows") > hot_key_rows(rows.sparkSession))
        top_keys = candidates_df.orderBy(desc("rows")).limit(MAX_HOT_KEYS).collect()
        return cls(
            key, tuple(row.hash for row in top_keys), sum(row.rows for row in top_keys)
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(self.key).isin(*self.hashes)

    def pieces(self, spark: SparkSession) -> int:
        """Return the number of splits for hot-key rows, using several per core to balance load."""
        min_splits = math.ceil(self.rows / hot_key_rows(spark))
        return min(
            max(min_splits, 8 * spark.sparkContext.defaultParallelism), MAX_PIECES
        )


def with_group_totals(
    rows: DataFrame, hot_keys: HotKeys, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add the aggregates in ``aggs``, grouped by ``hot_keys.key``, to every row.

    Hot-key rows are never shuffled: their totals (one row per key, at most ``MAX_HOT_KEYS``) are
    pre-aggregated and attached with a broadcast join.
    """
    window = Window.partitionBy(hot_keys.key)
    window_cols = {name: expr.over(window) for name, expr in aggs.items()}
    if not hot_keys:
        return rows.withColumns(window_cols)
    hot_df = rows.filter(hot_keys.matches())
    totals_df = hot_df.groupBy(hot_keys.key).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    joined_df = join_null_safe(hot_df, broadcast(totals_df), [hot_keys.key], "inner")
    return (
        rows.filter(~hot_keys.matches()).withColumns(window_cols).unionByName(joined_df)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Perform a left, inner or anti join, salting hot keys to spread them across tasks.

    ``lookup_df`` must be unique on the join keys ``on``, which must include ``hot_keys.key``. Its
    hot-key rows are replicated for every salt value, so there must be few of them.
    """
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    num_salts = when(hot_keys.matches(), hot_keys.pieces(rows.sparkSession)).otherwise(
        1
    )
    # The partition ID spreads identical rows. Unlike a random salt, it is stable across retries.
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def merge_group_key() -> Column:
    """Return a grouping key that is constant within a partition, for two-stage aggregation.

    On a large table, merging even one sketch or page per partition would overload a single task.
    """
    return (spark_partition_id() % MERGERS).alias("_merger")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the JSON size of ``rows`` is at most ``MAX_BROADCAST_BYTES``."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(rows) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else rows
