"""Reconcile the receipt folder and the registry with each other and with the ledger.

File contents are reduced to a size, hash or format in the scan task and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    struct,
    when,
)

from ledgerloom.functions.receipts import (
    content_kind,
    get_parent_folder,
    get_path_extension,
    receipt_path,
)
from ledgerloom.operators.skew import HotKeys, salted_join, with_group_totals
from ledgerloom.schemas import LONG, ORDER_KEY


def fingerprints(files: DataFrame) -> DataFrame:
    """Compute the size and MD5 hash of each file. Both are null if the file is unreadable."""
    size = octet_length("content").cast(LONG)
    return files.select(
        "receipt_path", size.alias("size_bytes"), md5("content").alias("md5_hash")
    )


def reconcile_receipts(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the reconciliation status of every path in the folder or the registry.

    Files and registry rows are unioned and aggregated by path and hash instead of joined, so a path
    with many registry rows is partially aggregated before the shuffle.
    """
    file_hashes = fingerprints(files).withColumn("is_file", lit(True))
    registry_hashes = registry.select(
        "receipt_path", "md5_hash", lit(False).alias("is_file")
    )
    is_file = col("is_file")
    is_registered = col("claims") > 0
    per_hash = (
        file_hashes.unionByName(registry_hashes, allowMissingColumns=True)
        .groupBy("receipt_path", "md5_hash")
        .agg(
            F.max("size_bytes").alias("size_bytes"),
            count_if(~is_file).alias("claims"),
            bool_or(is_file).alias("is_file"),
        )
    )
    status = (
        when(~bool_or(is_file), "missing")
        .when(~bool_or(is_registered), "unregistered")
        .when(F.max("size_bytes").isNull(), "unreadable")
        .when(~bool_or(is_registered & isnotnull("md5_hash")), "unhashed")
        .when(bool_or(is_registered & is_file), "ok")
        .otherwise("mismatch")
    )
    return per_hash.groupBy("receipt_path").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.max(when(is_file, col("md5_hash"))).alias("file_md5"),
        F.sum("claims").alias("registry_rows"),
        status.alias("verdict"),
    )


def damaged_receipts(
    files: DataFrame, registry: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find orders whose registered file has the status ``missing``, ``unreadable`` or ``mismatch``.

    Returns one row per order, path and ``registered_md5``, with the order's current document URL.
    """
    damaged_files = (
        reconcile_receipts(files, registry)
        .filter("verdict IN ('missing', 'unreadable', 'mismatch')")
        .selectExpr("receipt_path", "verdict AS damage")
    )
    registrations = (
        registry.filter(isnotnull("md5_hash"))
        .selectExpr(ORDER_KEY, "receipt_path", "md5_hash AS registered_md5")
        .distinct()
    )
    document_urls = ledger.select(ORDER_KEY, "document_url")
    for lookup, join_key in (
        (damaged_files, "receipt_path"),
        (document_urls, ORDER_KEY),
    ):
        registrations = salted_join(
            registrations, lookup, [join_key], HotKeys.find(registry, join_key), "inner"
        )
    return registrations


def classify_files_after_repair(
    files: DataFrame, existing_paths: DataFrame, written_paths: DataFrame
) -> DataFrame:
    """Classify files as ``kept``, ``created`` or ``replaced`` from pre-repair and written paths."""
    existing = existing_paths.selectExpr("receipt_path", "true AS is_old")
    written = written_paths.selectExpr("receipt_path", "true AS is_written")
    action = (
        when(isnull("is_written"), "kept")
        .when(isnull("is_old"), "created")
        .otherwise("replaced")
    )
    return (
        fingerprints(files)
        .join(existing, "receipt_path", "left")
        .join(written, "receipt_path", "left")
        .select("receipt_path", action.alias("action"), "size_bytes", "md5_hash")
    )


def find_misplaced_receipts(
    registry: DataFrame, ledger: DataFrame, base_path: str
) -> DataFrame:
    """Find registered receipts whose path doesn't match the order's current customer and URL."""
    expected = ledger.select(ORDER_KEY, receipt_path(base_path).alias("expected_path"))
    registered = registry.select(ORDER_KEY, "receipt_path").distinct()
    actual_path = col("receipt_path")
    expected_path = col("expected_path")
    reason = (
        when(expected_path.isNull(), "order_gone")
        .when(
            get_parent_folder(actual_path) != get_parent_folder(expected_path), "folder"
        )
        .otherwise("file_name")
    )
    joined = salted_join(
        registered, expected, [ORDER_KEY], HotKeys.find(registry, ORDER_KEY)
    )
    return joined.filter(~actual_path.eqNullSafe(expected_path)).withColumn(
        "reason", reason
    )


def find_shared_documents(registry: DataFrame) -> DataFrame:
    """Find orders that share a receipt hash, along with the order that registered it first.

    A placeholder page can be the receipt of a large share of all orders, so hashes may be skewed.
    """
    hashed = registry.filter(isnotnull("md5_hash"))
    order_hashes = hashed.groupBy("md5_hash", ORDER_KEY).agg(
        F.min("added_at").alias("first_added_at")
    )
    aggregations = {
        "order_count": count("*"),
        "original_order_id": min_by(ORDER_KEY, struct("first_added_at", ORDER_KEY)),
    }
    with_totals = with_group_totals(
        order_hashes, HotKeys.find(hashed, "md5_hash"), aggregations
    )
    return with_totals.filter("order_count > 1")


def summarize_file_formats(files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by extension and detected format."""
    size = coalesce(octet_length("content"), lit(0)).cast(LONG)
    return files.groupBy(
        get_path_extension(col("receipt_path")).alias("extension"),
        content_kind(col("content")).alias("content_kind"),
    ).agg(
        count("*").alias("file_count"),
        F.sum(size).alias("total_bytes"),
        F.max(size).alias("largest_bytes"),
    )
