"""Download receipts, store them in per-customer folders, and read them back."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from functools import lru_cache, partial
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, octet_length, when
from pyspark.sql.types import StructType

from ledgerloom.functions.outcomes import (
    SUCCESS_STATUS_CODES,
    is_success,
    format_http_error,
)
from ledgerloom.functions.receipts import get_url_error, get_relative_path, receipt_path
from ledgerloom.schemas import BINARY, BOOLEAN, INT, LONG, STRING, build_schema
from ledgerloom.sources.calls import (
    Call,
    call_per_row,
    repartition_by_range,
    repartition_by_hash,
)
from ledgerloom.sources.causes import describe_error
from ledgerloom.sources.files import list_files, read_files_in_bulk, write_files
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.transport import Request, Send, Transport

_INVALID_URL_ERROR = "the order has no HTTP or HTTPS link"
_RESPONSE_SCHEMA = build_schema(failure=STRING, http_status=INT, error=STRING)


def fetch_documents(
    orders_df: DataFrame, transport: Transport, num_partitions: int | None = None
) -> DataFrame:
    """Download each order's ``document_url``. A failed download affects only that order.

    Adds ``outcome`` (``missing_url``, ``bad_url``, ``connection``, ``timeout``, ``http_error`` or
    ``ok``) and ``http_status``. Successful rows get ``content``, ``size_bytes`` and ``md5_hash``;
    failed rows get an ``error`` message with secrets redacted.

    Orders are distributed evenly across ``num_partitions``, so a widely shared URL can't cause
    skew. Each partition is sorted by URL so that its orders with the same URL share a request.
    """
    fetched_df = _request_documents(
        orders_df,
        transport,
        num_partitions,
        build_schema(_RESPONSE_SCHEMA, content=BINARY),
    )
    size = octet_length("content").cast(LONG)
    return fetched_df.withColumns({"size_bytes": size, "md5_hash": F.md5("content")})


def fetch_and_store_documents(
    orders_df: DataFrame,
    transport: Transport,
    base: Folder,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like :func:`fetch_documents`, but write each one to its receipt path, overwriting any file.

    The thread that downloads a document also hashes and writes it, so a task holds at most one
    document per thread. Returns ``receipt_path`` instead of ``content``; the path is null unless
    the file was written. If the write fails, the order's outcome is ``unwritable``.
    """
    path = col("receipt_path")
    targets_df = orders_df.withColumn(
        "receipt_path", receipt_path(str(base))
    ).withColumn("name", get_relative_path(path, str(base)))
    schema = build_schema(_RESPONSE_SCHEMA, size_bytes=LONG, md5_hash=STRING)
    stored_df = _request_documents(
        targets_df,
        transport,
        num_partitions,
        schema,
        then=("name", partial(_write_document, base)),
    )
    return stored_df.withColumn(
        "receipt_path", when(col("outcome") == "ok", path)
    ).drop("name")


def restore_receipts(
    fetched_df: DataFrame, base: Folder, registered_base: str
) -> DataFrame:
    """Restore fetched documents to ``receipt_path`` if their checksum matches ``registered_md5``.

    Only paths under ``registered_base`` are written, remapped to ``base``. A successful
    download's outcome becomes ``restored``, ``changed_at_host`` or ``unwritable``.
    """
    name = coalesce(get_relative_path(col("receipt_path"), registered_base), lit(""))
    md5_matches = col("md5_hash") == col("registered_md5")
    files_df = fetched_df.withColumns(
        {"name": name, "content": when(md5_matches, col("content"))}
    )
    outcome = (
        when(col("outcome") != "ok", col("outcome"))
        .when(~md5_matches, "changed_at_host")
        .when(isnull("write_error"), "restored")
        .otherwise("unwritable")
    )
    return (
        write_files(files_df, base).withColumn("outcome", outcome).drop("write_error")
    )


def unpack_receipt_folder(
    files_df: DataFrame, base: Folder, exported_base: str
) -> None:
    """Write exported ``(receipt_path, content)`` rows under ``exported_base`` to files in ``base``.

    Null content produces an unreadable file. Fails if any file can't be written.

    Rows are range-partitioned by name, so each task writes one subfolder at a time. Otherwise,
    tasks would contend for the same folders, and the disk would load and flush each one repeatedly.
    """

    def create_writer() -> Call:
        ensure_folder = lru_cache(maxsize=1)(base.create)

        def write_file(name: str, content: bytes | None) -> tuple[bool]:
            ensure_folder(posixpath.dirname(name))
            if content is None:
                base.write_unreadable(name)
            else:
                base.write(name, content, replace=True)
            return (True,)

        return write_file

    name = coalesce(get_relative_path(col("receipt_path"), exported_base), lit(""))
    targets_df = files_df.select(name.alias("name"), "content")
    arg_cols = targets_df.columns
    schema = build_schema(written=BOOLEAN)
    call_per_row(
        repartition_by_range(targets_df, ["name"]),
        create_writer,
        arg_cols,
        schema,
        drop=arg_cols,
    ).count()


def read_receipt_folder(spark: SparkSession, location: Location) -> DataFrame:
    """Return ``receipt_path`` and ``content`` for every file under a folder, regardless of name."""
    base = Folder.at(spark, location)
    return _to_receipt_files(
        read_files_in_bulk(list_files(spark, base, depth=3), base), base
    )


def read_registered_receipts(registry_df: DataFrame, location: Location) -> DataFrame:
    """Like :func:`read_receipt_folder`, but read only the registry's ``receipt_path`` values.

    No directory listing is needed, so even a very large customer's files are located in parallel.
    """
    base = Folder.at(registry_df.sparkSession, location)
    names_df = registry_df.select(
        get_relative_path(col("receipt_path"), str(base)).alias("name")
    )
    return _to_receipt_files(
        read_files_in_bulk(names_df.dropna().distinct(), base).filter("found"), base
    )


def _to_receipt_files(files_df: DataFrame, base: Folder) -> DataFrame:
    return files_df.select(
        concat(lit(f"{base}/"), "name").alias("receipt_path"), "content"
    )


def _request_documents(
    orders_df: DataFrame,
    transport: Transport,
    num_partitions: int | None,
    result_schema: StructType,
    then: tuple[str, Call] | None = None,
) -> DataFrame:
    url = col("document_url")
    connect = transport.connect
    requests_df = (
        repartition_by_hash(
            transport.add_context(orders_df), orders_df.columns, num_partitions
        )
        .withColumn("link", when(get_url_error(url).isNull(), url))
        .sortWithinPartitions("link")
    )
    arg_cols = ["link", *transport.context]
    responses_df = call_per_row(
        requests_df,
        lambda: partial(_download, connect),
        arg_cols,
        result_schema,
        drop=arg_cols,
        threads=transport.threads,
        share=True,
        then=then,
    )
    status = col("http_status")
    http_outcome = when(is_success(status), "ok").otherwise("http_error")
    fallback_error = when(
        ~is_success(status),
        coalesce(format_http_error(status), lit(_INVALID_URL_ERROR)),
    )
    outcome_cols = {
        "outcome": coalesce(get_url_error(url), "failure", http_outcome),
        "error": coalesce("error", fallback_error),
    }
    return responses_df.withColumns(outcome_cols).drop("failure")


def _download(
    connect: Callable[..., Send], link: str | None, *context: object
) -> tuple:
    """Download ``link`` and return the ``_RESPONSE_SCHEMA`` values, plus the content on success."""
    if link is None:
        return None, None, None, None
    send = connect(*context)
    try:
        response = send(Request("GET", link))
    except Exception as error:
        failure = "timeout" if isinstance(error, TimeoutError) else "connection"
        passwords = re.findall(r"://[^/:]*:([^/]*)@", link)
        return failure, None, describe_error(error, *passwords), None
    return (
        None,
        response.status,
        None,
        response.body if response.status in SUCCESS_STATUS_CODES else None,
    )


def _write_document(
    base: Folder,
    name: str,
    failure: str | None,
    status: int | None,
    error: str | None,
    content: bytes | None,
) -> tuple:
    if content is None:
        return failure, status, error, None, None
    try:
        base.write(name, content, replace=True)
    except OSError as write_error:
        failure, error = "unwritable", describe_error(write_error)
    return (
        failure,
        status,
        error,
        len(content),
        md5(content, usedforsecurity=False).hexdigest(),
    )
