"""Find customer codes that are linked by a shared order.

Almost every shared order has two codes, but a placeholder order key can appear with most customers.
To avoid generating all pairs of codes, groups are computed from one edge per code and order, and
direct links are counted with bitmaps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    struct,
)

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import HotKeys, salted_join, with_group_totals
from ledgerloom.schemas import CUSTOMER_KEY, ORDER_KEY
from ledgerloom.scratch import materialize

# The join of an order's codes to its bitmap is salted so each task gets about this many codes.
CODES_PER_SLICE = 256


def find_linked_codes(*tables: DataFrame) -> DataFrame:
    """Return each linked code with its group's minimum code and size, and its ``direct_links``."""
    order_codes = _get_cooccurring_codes(tables)
    groups = connected_components(
        order_codes.selectExpr("code AS node", "least_code AS other")
    )
    with_sizes = with_group_totals(
        groups, HotKeys.find(groups, "root"), {"group_size": count("*")}
    )
    return (
        with_sizes.withColumnRenamed("node", "code")
        .join(_count_direct_links(order_codes), "code")
        .selectExpr(
            f"code AS {CUSTOMER_KEY}",
            "root AS group_code",
            "group_size",
            "direct_links",
        )
    )


def _get_cooccurring_codes(tables: tuple[DataFrame, ...]) -> DataFrame:
    """Return the distinct codes of each multi-code order, with their count and minimum."""
    pairs = [
        table.select(ORDER_KEY, col(CUSTOMER_KEY).alias("code")) for table in tables
    ]
    order_codes = reduce(DataFrame.union, pairs).filter(isnotnull("code"))
    aggs = {"codes": count("*"), "least_code": F.min("code")}
    with_counts = with_group_totals(
        order_codes.distinct(), HotKeys.find(order_codes, ORDER_KEY), aggs
    )
    return materialize(with_counts.filter("codes > 1"), "sightings")


def _count_direct_links(order_codes: DataFrame) -> DataFrame:
    """Count the other codes that each code shares an order with.

    Codes get integer ids, and each order's codes are encoded as a sparse bitmap of non-zero 64-bit
    words. A code is linked to all codes of its largest order, whose count is known without scanning
    the bitmap. Its additional links are the union of its other orders' bitmaps minus the bitmap of
    the largest order.
    """
    largest_order = F.max(struct("codes", ORDER_KEY)).alias("largest")
    per_code = order_codes.groupBy("code").agg(largest_order)
    codes = materialize(
        per_code.withColumn("number", monotonically_increasing_id()), "codes"
    )
    indexed = salted_join(
        order_codes, codes, ["code"], HotKeys.find(order_codes, "code"), "inner"
    )
    indexed = indexed.withColumn("slices", ceil(col("codes") / CODES_PER_SLICE))
    bitmaps = (
        indexed.groupBy(ORDER_KEY, "slices", expr("number DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
        .selectExpr(
            ORDER_KEY, "word", "bits", "explode(sequence(0, slices - 1)) AS slice"
        )
    )
    other_order_bitmaps = (
        indexed.filter(col(ORDER_KEY) != col("largest")[ORDER_KEY])
        .selectExpr("number", "largest", ORDER_KEY, "number % slices AS slice")
        .join(bitmaps, [ORDER_KEY, "slice"])
        .groupBy("number", "largest", "word")
        .agg(bit_or("bits").alias("met"))
        .withColumn(
            "slice", col("number") % ceil(col("largest.codes") / CODES_PER_SLICE)
        )
    )
    additional_links = (
        other_order_bitmaps.withColumn(ORDER_KEY, col("largest")[ORDER_KEY])
        .join(bitmaps, [ORDER_KEY, "slice", "word"], "left")
        .groupBy("number")
        .agg(expr("sum(bit_count(met & ~coalesce(bits, 0L)))").alias("more"))
    )
    link_counts = codes.join(additional_links, "number", "left")
    return link_counts.selectExpr(
        "code", "largest.codes - 1 + coalesce(more, 0) AS direct_links"
    )
