"""Tests for receipt paths, receipt audits and the download log."""

import hashlib

from pyspark.sql.functions import col

from ledgerloom.functions.receipts import get_url_extension, receipt_path
from ledgerloom.operators import failures, receipt_audit, receipts
from ledgerloom.schemas import (
    DOWNLOAD_LOG,
    FAILURE_SET,
    LEDGER,
    RECEIPT_FILES,
    REGISTRY,
)
from tests.builders import make_attempt, day, make_df, keys, order, registration, values


def test_extracts_url_extension_or_defaults_to_dat(spark):
    expected = {
        "https://h/a/r.pdf?x=1.2#f.g": ".pdf",
        "https://h/a.tar.gz": ".gz",
        "https://h/a b.PDF;s=1.5": ".PDF",
        "https://h/a.": ".",
        "https://h/a;b/..c.d\n": ".d\n",
        "r.png": ".png",
    }
    no_ext = [
        "https://h/a/.hidden",
        "https://h/v1.2/r",
        "https://h/a.pdf/",
        "https://h.example",
    ]
    expected |= dict.fromkeys([*no_ext, "//h.example?a/b.c", "a.b:c", "", None], ".dat")
    urls = make_df(spark, LEDGER, ({"document_url": url} for url in expected))

    result = urls.select(
        "document_url", get_url_extension(col("document_url")).alias("extension")
    )

    assert dict(values(result)) == expected


def test_path_escaping_prevents_traversal_and_collisions(spark):
    expected = {
        ("1", "A"): "/b/A_receipts/1_receipt.dat",
        ("2", None): "/b/None_receipts/2_receipt.dat",
        ("", ""): "/b/_receipts/_receipt.dat",
        ("a/b", "../x"): "/b/..%2Fx_receipts/a%2Fb_receipt.dat",
        ("a%2Fb", "..\\x"): "/b/..%5Cx_receipts/a%252Fb_receipt.dat",
    }
    orders = make_df(spark, LEDGER, (order(*ids) for ids in expected))
    result = orders.select(
        "partner_order_id", "customer_code", receipt_path("/b").alias("path")
    )
    assert {row[:2]: row[2] for row in values(result)} == expected


def test_reconciles_files_against_registry(spark):
    valid_md5 = hashlib.md5(b"").hexdigest()
    contents = dict(
        unregistered=None, unreadable=None, unhashed=b"", ok=b"", mismatch=b"x"
    )
    hashes = {"missing": [valid_md5], "unreadable": [None], "unhashed": [None, None]}
    hashes |= {"ok": ["wrong", None, valid_md5], "mismatch": [valid_md5, None]}
    files = [
        {"receipt_path": path, "content": content} for path, content in contents.items()
    ]
    rows = [
        {"receipt_path": path, "md5_hash": md5}
        for path in hashes
        for md5 in hashes[path]
    ]

    result = receipt_audit.reconcile_receipts(
        make_df(spark, RECEIPT_FILES, files), make_df(spark, REGISTRY, rows)
    )

    expected = [
        (path, path, len(hashes.get(path, []))) for path in sorted(contents | hashes)
    ]
    assert values(result, "receipt_path", "verdict", "registry_rows") == expected


def test_deduplication_keeps_latest_row_and_prefers_non_null_hash(spark):
    entries = [(1, "a"), (2, None), (2, "c")] * 2 + [(2, "b")]
    rows = [registration("1", added_day, md5_hash=md5) for added_day, md5 in entries]
    deduplicated = receipts.deduplicate_by_order(make_df(spark, REGISTRY, rows))
    assert values(deduplicated, "added_at", "md5_hash", "copies") == [(day(2), "b", 7)]


def test_shared_documents_require_distinct_orders(spark):
    entries = [
        ("b", 1, "x"),
        ("a", 1, "x"),
        ("a", 2, "x"),
        ("c", 1, "y"),
        ("c", 2, "y"),
    ]
    entries += [("d", 1, None), ("e", 1, None)]
    rows = [
        registration(key, added_day, md5_hash=md5) for key, added_day, md5 in entries
    ]
    shared = receipt_audit.find_shared_documents(make_df(spark, REGISTRY, rows))
    assert values(shared) == [("x", "a", day(1), 2, "a"), ("x", "b", day(1), 2, "a")]


LOG_ROWS = [
    make_attempt("1", 1, False, "timeout"),
    make_attempt("1", 2, False),
    make_attempt("1", 5, True),
    make_attempt("1", 6, True),
    make_attempt("1", 9, False, "http_404"),
] * 2


def test_attempt_label_depends_on_previous_attempt(spark):
    labelled = failures.label_attempts(make_df(spark, DOWNLOAD_LOG, LOG_ROWS))
    labels = [label for _, label in values(labelled, "attempt", "label")]
    assert labels == [
        "first_failure",
        "repeat_failure",
        "recovered",
        "ok",
        "first_failure",
    ]


def test_failure_episodes_preserve_null_errors(spark):
    assert values(
        failures.find_failure_episodes(make_df(spark, DOWNLOAD_LOG, LOG_ROWS))
    ) == [
        ("1", 1, 2, day(2), "timeout", None, day(6)),
        ("1", 9, 1, day(10), "http_404", "http_404", None),
    ]


def test_latest_attempt_determines_failure_set(spark):
    log = make_df(spark, DOWNLOAD_LOG, [*LOG_ROWS, make_attempt("recovered", 1, True)])
    updated = failures.next_failure_set(
        make_df(spark, FAILURE_SET, keys("idle", "recovered")), log
    )
    assert values(updated) == [("1", True, "http_404"), ("idle", False, None)]
