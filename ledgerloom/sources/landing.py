"""The landing folder: one UTF-8 JSON file per API response, never overwritten.

Files are named ``snapshot_<id>.json`` or ``snapshot_<id>_request_<id>.json`` and may be in any
subfolder. The snapshot id defines the arrival order, so files with other names can't be loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    try_validate_utf8,
    xxhash64,
)

from ledgerloom.schemas import BINARY, LONG, STRING
from ledgerloom.sources.files import create_files, list_files, read_files
from ledgerloom.sources.folder import TEMP_FILE_PATTERN, Folder

# Each day's files are hash-partitioned into new subfolders, which stay small and are listed in
# parallel. Ids from the poller are timestamps in microseconds.
SUBFOLDERS_PER_DAY = 32
_IDS_PER_DAY = 24 * 60 * 60 * 10**6

_FILE_NAME_PATTERN = r"(?:\A|/)snapshot_(-?\d+)(?:_request_(-?\d+))?\.json\z"


def snapshot_file_name() -> Column:
    """Build the relative landing path from a row's ``snapshot_id`` and ``request_id``."""
    day = floor(col("snapshot_id") / _IDS_PER_DAY)
    subfolder = pmod(xxhash64("snapshot_id"), SUBFOLDERS_PER_DAY)
    return concat(
        format_string("day%d-%02d/snapshot_", day, subfolder),
        concat_ws("_request_", "snapshot_id", "request_id"),
        lit(".json"),
    )


def write_snapshot_files(snapshots: DataFrame, landing: Folder) -> DataFrame:
    """Write each non-null ``payload`` as a file.

    Replaces that column with ``write_error`` and ``kept``, the content of any pre-existing file.
    """
    files = snapshots.withColumns(
        {"name": snapshot_file_name(), "content": col("payload").cast(BINARY)}
    )
    return create_files(files.drop("payload"), landing)


def land_snapshots(snapshots: DataFrame, landing: Folder) -> None:
    """Restore archived snapshots to a landing folder. Raises OSError if any write fails."""
    error = (
        write_snapshot_files(snapshots, landing).agg(F.max("write_error")).first()[0]
    )
    if error:
        raise OSError(f"not every snapshot landed in {landing}: {error}")


def list_landing(spark: SparkSession, landing: Folder) -> DataFrame:
    """List completed files, parsing ``snapshot_id`` and ``request_id`` from ``name`` if present."""
    id_columns = {
        "snapshot_id": regexp_extract("name", _FILE_NAME_PATTERN, 1).try_cast(LONG),
        "request_id": regexp_extract("name", _FILE_NAME_PATTERN, 2).try_cast(LONG),
    }
    return (
        list_files(spark, landing)
        .filter(~col("name").rlike(TEMP_FILE_PATTERN))
        .withColumns(id_columns)
    )


def read_snapshots(listing: DataFrame, landing: Folder) -> DataFrame:
    """Read the listed snapshots. ``payload`` is null if the file is missing or not valid UTF-8."""
    files = read_files(listing.filter(isnotnull("snapshot_id")), landing)
    payload = try_validate_utf8(col("content").cast(STRING))
    return files.withColumn("payload", payload).drop("name", "found", "content")
