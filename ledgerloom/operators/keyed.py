"""Deduplication, join and upsert helpers for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, equal_null, isnotnull, lit, row_number

from ledgerloom.schemas import ORDER_KEY


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Spark also applies the rank limit before the shuffle, so each task emits one row per key and hot
    keys cause no skew.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc, order_by))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in key}
    join_conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), join_conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, aliases[name]) for name in key}
        )
    return joined.drop(*aliases.values())


def upsert_by_key(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    *,
    null_key: bool = False,
) -> DataFrame:
    """Upsert ``incoming``, which must have one row per key, into ``existing``.

    With ``null_key``, the join is null-safe and therefore can't take advantage of bucketing.
    """
    join = join_null_safe if null_key else DataFrame.join
    unmatched = join(existing, incoming.select(*key), list(key), "left_anti")
    return unmatched.unionByName(incoming, allowMissingColumns=True)


def get_distinct_order_keys(df: DataFrame) -> DataFrame:
    """Return the distinct order keys. Joining to these avoids skew from heavily repeated orders."""
    return df.select(ORDER_KEY).distinct()


def filter_to_incoming_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter ``existing`` to the orders that appear in ``incoming``.

    Spark can't broadcast the left side of an outer, semi or anti join, so looking up a few orders
    in a large table would shuffle the whole table. With this pre-filter it is only scanned. If
    ``incoming`` is also large, this join and the next share one shuffle.
    """
    return existing.join(get_distinct_order_keys(incoming), ORDER_KEY, "left_semi")


def with_membership(
    orders: DataFrame, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true if the order appears in ``lookup`` at least once."""
    flagged = get_distinct_order_keys(lookup).withColumn(flag_column, lit(True))
    return orders.join(flagged, ORDER_KEY, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )
