"""List, read, write and move many small files on the executors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.schemas import BINARY, BOOLEAN, LONG, STRING, build_schema
from ledgerloom.scratch import materialize
from ledgerloom.sources.calls import (
    call_per_row,
    repartition_by_range,
    repartition_by_hash,
)
from ledgerloom.sources.causes import describe_error
from ledgerloom.sources.folder import Entry, Folder

_ENTRY_SCHEMA = build_schema(name=STRING, is_folder=BOOLEAN)
_ENTRIES_PER_BATCH = 10_000

# Remote storage has much higher latency than a disk, so each task handles several files at once.
_REMOTE_THREADS = 16


def list_files(spark: SparkSession, folder: Folder, depth: int = 2) -> DataFrame:
    """Return the ``name`` of every file under a folder, including hidden and empty files.

    The first ``depth`` levels are listed one at a time, with a repartition between levels; deeper
    levels are traversed recursively. Neither the filesystem nor Arrow can split a folder's listing,
    so one task streams just the names, and all per-file work is distributed across many tasks.
    """

    def walk_entries(entries: Iterable[Entry], levels: float) -> Iterator[Entry]:
        for entry in entries:
            if entry.is_folder and levels:
                yield from walk_entries(folder.entries(entry.name), levels - 1)
            else:
                yield entry

    def expand_folders(
        levels: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        entries = (Entry(**row) for batch in batches for row in batch.to_pylist())
        return _to_record_batches(walk_entries(entries, levels))

    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "true AS is_folder"
    )
    for _ in range(depth - 1):
        entries_df = repartition_by_hash(
            entries_df.mapInArrow(partial(expand_folders, 1), _ENTRY_SCHEMA), ["name"]
        )
    return entries_df.mapInArrow(
        partial(expand_folders, math.inf), _ENTRY_SCHEMA
    ).select("name")


def read_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Read each file ``name``, adding a ``found`` flag and its ``content`` (null if unreadable).

    Partitions are sorted by name so that a task doesn't have to revisit a folder.
    """
    return _read(
        repartition_by_hash(files_df, ["name"]).sortWithinPartitions("name"), folder
    )


def read_files_in_bulk(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Like :func:`read_files`, but optimized for more small files than fit in the page cache.

    Random access costs one disk request per file, but files written together are adjacent on disk
    regardless of folder. Tasks therefore read files in write-time order and prefetch them in
    batches, so one disk request can serve several files.

    Timestamps are eagerly materialized to a scratch table, so a task retry can't drop or duplicate
    a file that is modified later.
    """
    if not folder.is_mounted:
        return read_files(files_df, folder)

    def get_write_time(name: str) -> tuple[int | None]:
        return (folder.written_at(name),)

    sorted_df = repartition_by_range(files_df, ["name"])
    schema = build_schema(written_at=LONG)
    timestamped_df = materialize(
        call_per_row(sorted_df, lambda: get_write_time, ["name"], schema), "listing"
    )
    return _read(
        repartition_by_range(timestamped_df, ["written_at", "name"]).drop("written_at"),
        folder,
    )


def write_files(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write each row's non-null ``content`` to the file ``name``, overwriting any existing file.

    Both columns are replaced by ``write_error``, so a failed write affects only its row.
    Writes are atomic, which makes task retries safe.
    """

    def write(name: str, content: bytes | None) -> tuple[str | None]:
        try:
            if content is not None:
                folder.write(name, content, replace=True)
        except OSError as error:
            return (describe_error(error),)
        return (None,)

    arg_cols = ["name", "content"]
    schema = build_schema(write_error=STRING)
    return call_per_row(
        rows,
        lambda: write,
        arg_cols,
        schema,
        drop=arg_cols,
        threads=_get_thread_count(folder),
    )


def create_files(rows: DataFrame, folder: Folder) -> DataFrame:
    """Like :func:`write_files`, but preserve existing files and return their bytes in ``kept``."""

    def create(name: str, content: bytes | None) -> tuple[str | None, bytes | None]:
        try:
            is_new = content is not None and folder.write(name, content, replace=False)
            return None, (
                folder.read(name) if not is_new and folder.exists(name) else None
            )
        except OSError as error:
            return describe_error(error), None

    arg_cols = ["name", "content"]
    schema = build_schema(write_error=STRING, kept=BINARY)
    return call_per_row(
        rows,
        lambda: create,
        arg_cols,
        schema,
        drop=arg_cols,
        threads=_get_thread_count(folder),
    )


def move_files(rows: DataFrame, folder: Folder) -> DataFrame:
    """Move each file ``name`` to ``new_name`` unless the target exists. Adds ``move_error``."""

    def move(name: str, new_name: str) -> tuple[str | None]:
        try:
            folder.move(name, new_name)
        except OSError as error:
            return (describe_error(error),)
        return (None,)

    files_df = repartition_by_hash(rows, ["name"])
    schema = build_schema(move_error=STRING)
    return call_per_row(
        files_df,
        lambda: move,
        ["name", "new_name"],
        schema,
        threads=_get_thread_count(folder),
    )


def _read(files_df: DataFrame, folder: Folder) -> DataFrame:
    def read(name: str) -> tuple[bool, bytes | None]:
        try:
            return True, folder.read(name)
        except OSError as error:
            return not isinstance(error, FileNotFoundError), None

    schema = build_schema(found=BOOLEAN, content=BINARY)
    return call_per_row(
        files_df,
        lambda: read,
        ["name"],
        schema,
        threads=_get_thread_count(folder),
        announce=folder.read_ahead,
    )


def _get_thread_count(folder: Folder) -> int:
    return 1 if folder.is_mounted else _REMOTE_THREADS


def _to_record_batches(entries: Iterator[Entry]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_ENTRY_SCHEMA)
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*batch)], schema=schema)
