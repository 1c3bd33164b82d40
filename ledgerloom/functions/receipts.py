"""Column expressions for receipt URLs, file paths and contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    startswith,
    substr,
    substring_index,
    when,
)

from ledgerloom.schemas import CUSTOMER_KEY, ORDER_KEY

# Receipts are stored at <base>/<customer>_receipts/<order>_receipt<extension>.
FOLDER_SUFFIX = "_receipts"
FILE_SUFFIX = "_receipt"
DEFAULT_EXTENSION = ".dat"
NO_CUSTOMER = "None"

# Percent-encode separators to prevent path traversal. "%" comes first to avoid double encoding.
_PATH_ESCAPES = (("%", "%25"), ("/", "%2F"), ("\\", "%5C"))

# Magic bytes of the file formats that receipt hosts serve.
_FILE_SIGNATURES = (
    ("pdf", b"%PDF"),
    ("png", b"\x89PNG"),
    ("jpeg", b"\xff\xd8\xff"),
    ("gzip", b"\x1f\x8b"),
    ("markup", b"<"),
)

_URL_EXTENSION_PATTERN = (
    r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?+"  # scheme
    r"(?://[^/?#]*+)?+"  # host
    r"(?:[^?#]*/)?+"  # directories
    r"\.*+[^;?#]*"  # file name; leading dots don't start an extension
    r"(\.[^;?#]*)"
)


def get_url_error(url: Column) -> Column:
    """Return ``missing_url`` or ``bad_url`` if the URL can't be requested, otherwise null."""
    return when(url.isNull() | (url == ""), "missing_url").when(
        ~url.rlike(r"(?i)\Ahttps?://"), "bad_url"
    )


def get_url_extension(url: Column) -> Column:
    """Return the URL's file extension, preserving its dot and case, or the default extension."""
    extension = nullif(regexp_extract(url, _URL_EXTENSION_PATTERN, 1), lit(""))
    return coalesce(extension, lit(DEFAULT_EXTENSION))


def get_path_extension(path: Column) -> Column:
    """Return the file's last extension, including the dot; an empty string if it has none."""
    file_name = substring_index(path, "/", -1)
    suffix = concat(lit("."), substring_index(file_name, ".", -1))
    return when(file_name.contains("."), suffix).otherwise("")


def get_parent_folder(path: Column) -> Column:
    """Return the parent folder of a path, including the trailing slash."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def receipt_folder(base: str) -> Column:
    """Return the receipt folder under ``base`` for the order's customer."""
    customer = _escape_path_segment(coalesce(CUSTOMER_KEY, lit(NO_CUSTOMER)))
    return concat(lit(f"{base}/"), customer, lit(FOLDER_SUFFIX))


def receipt_path(base: str) -> Column:
    """Build the order's receipt path under ``base``. Paths are unique per order."""
    return concat(
        receipt_folder(base),
        lit("/"),
        _escape_path_segment(col(ORDER_KEY)),
        lit(FILE_SUFFIX),
        get_url_extension(col("document_url")),
    )


def get_relative_path(path: Column, base: str) -> Column:
    """Return the path relative to ``base``; null if it is not under ``base``."""
    return when(path.startswith(f"{base}/"), substr(path, lit(len(base) + 2)))


def rebase_path(path: Column, old_base: str, new_base: str) -> Column:
    """Rebase a path under ``old_base`` onto ``new_base``. Other paths are unchanged."""
    return coalesce(
        concat(lit(f"{new_base}/"), get_relative_path(path, old_base)), path
    )


def content_kind(content: Column) -> Column:
    """Detect a file's format from its magic bytes, regardless of its extension."""
    file_format = when(content.isNull(), "unreadable").when(
        octet_length(content) == 0, "empty"
    )
    for name, signature in _FILE_SIGNATURES:
        file_format = file_format.when(startswith(content, lit(signature)), name)
    return file_format.otherwise("other")


def _escape_path_segment(segment: Column) -> Column:
    for character, escape in _PATH_ESCAPES:
        segment = replace(segment, lit(character), lit(escape))
    return segment
