"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet supports neither transactions nor updates, so Spark writes every change to a new
folder, and a small commit file then lists the folders that make up each table. Readers rely only
on commit files: commits are atomic, a failed job leaves the last version readable, and old versions
are immutable. A commit writes only the changed rows (a delta), never the whole table.

A store supports one writer at a time. A conflicting commit fails rather than overwrite the first.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ledgerloom.operators.keyed import get_latest_per_key, upsert_by_key
from ledgerloom.schemas import BOOLEAN, LONG, build_schema
from ledgerloom.session import run_concurrently
from ledgerloom.sources.buckets import read_bucketed, write_bucketed
from ledgerloom.sources.folder import Folder, Location

# Metadata columns in a keyed table's deltas: the tombstone flag and the version that wrote the row.
REMOVED = "_removed"
WRITTEN_IN = "_written_in"

# Once this many deltas accumulate, they are compacted into one to keep reads cheap.
FOLD_SIZE = 8

# A DataFrame to write, or existing Parquet files to reference in place.
Rows = DataFrame | Location


class CommitConflictError(RuntimeError):
    """Another writer has committed since this one read the store."""


@dataclass(frozen=True)
class Table:
    """A table definition. If it has a ``key``, added rows are upserted on that key.

    ``null_key`` means the key can contain nulls, which are matched with null-safe equality.
    """

    name: str
    schema: StructType = field(compare=False)
    key: tuple[str, ...] = ()
    null_key: bool = False


class Part(NamedTuple):
    """A Parquet folder, the latest version it contains, and its delta count (0: a full table)."""

    path: str
    version: int
    changes: int
    buckets: int | None = None


class Store:
    """A set of versioned tables at one location."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.folder = Folder.at(spark, location)
        self.commits = self.folder / "commits"

    def latest(self) -> Version:
        """Return the latest version. A store with no commits is at version 0, with empty tables."""

        def is_missing(number: int) -> bool:
            return not self.commits.exists(_commit_file_name(number))

        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.version(bisect_left(range(1, upper_bound), True, key=is_missing))

    def version(self, number: int) -> Version:
        """Return the state of the store as of commit ``number``."""
        if number == 0:
            return Version(self, 0, {}, {})
        record = json.loads(self.commits.read(_commit_file_name(number)))
        parts = {
            name: [Part(**part) for part in table_parts]
            for name, table_parts in record["tables"].items()
        }
        return Version(self, number, parts, record["progress"])

    def new_folder(self, table: Table) -> Folder:
        """Return a unique data folder for a table, invisible to readers until it is committed."""
        return self.folder / table.name / uuid.uuid4().hex

    def path_of(self, location: Location) -> str:
        """Return the path to record in a commit: relative if inside the store, for portability."""
        return Folder.at(self.spark, location).uri.removeprefix(f"{self.folder.uri}/")

    def folder_at(self, path: str) -> Folder:
        """Resolve a path recorded in a commit. The inverse of :meth:`path_of`."""
        return Folder(path) if "://" in path else self.folder / path

    def write(self, table: Table, rows: DataFrame) -> Folder:
        """Write rows to a new folder."""
        folder = self.new_folder(table)
        rows.write.parquet(folder.uri)
        return folder


@dataclass(frozen=True)
class Version:
    """An immutable view of all tables in a store, with the writer's ``progress`` metadata."""

    store: Store
    number: int
    parts: Mapping[str, list[Part]]
    progress: Mapping[str, Any]

    def read(self, table: Table, *extra_columns: str) -> DataFrame:
        """Read a table. For a keyed table, ``extra_columns`` may include ``WRITTEN_IN``."""
        parts = self.parts.get(table.name, [])
        if table.key and len(parts) > 1:
            base = self._scan(table, parts[:1])
            changes = self._net(table, parts[1:])
            merged = upsert_by_key(base, changes, table.key, null_key=table.null_key)
            rows = merged.filter(f"{REMOVED} IS NOT TRUE")
        else:
            rows = self._scan(table, parts)
        return rows.select(*table.schema.names, *extra_columns)

    def changes(self, table: Table, since: int) -> DataFrame | None:
        """Return the latest change per key after version ``since``, with the ``REMOVED`` flag.

        Returns None if the table has been overwritten since then, as any row may have changed.
        """
        parts = [
            part for part in self.parts.get(table.name, []) if part.version > since
        ]
        if not all(part.changes for part in parts):
            return None
        return self._net(table, parts).filter(col(WRITTEN_IN) > since).drop(WRITTEN_IN)

    def commit(
        self,
        *,
        replace: Mapping[Table, Rows] | None = None,
        add: Mapping[Table, Rows] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> Version:
        """Commit a new version: ``replace`` whole tables, ``add`` rows and record ``progress``."""
        jobs = {}
        for write, tables in ((self._replaced, replace), (self._extended, add)):
            for table, rows in (tables or {}).items():
                jobs[table.name] = partial(write, table, rows)
        written = run_concurrently(self.store.spark, list(jobs.values()))
        return self._published(dict(zip(jobs, written)), progress or {})

    def compact(self, *tables: Table) -> Version:
        """Rewrite each table as a single part, so reads no longer need to merge deltas."""
        return self.commit(replace={table: self.read(table) for table in tables})

    def bucket(self, table: Table, buckets: int) -> Version:
        """Compact a table into ``buckets`` files, bucketed by key.

        Subsequent merges shuffle only the deltas, regardless of their size.
        """
        folder = self.store.new_folder(table)
        write_bucketed(
            self.read(table).to(_stored_schema(table)), folder, table.key, buckets
        )
        part = Part(self.store.path_of(folder), self.number + 1, 0, buckets)
        return self._published({table.name: [part]}, {})

    def buckets(self, table: Table) -> int | None:
        """Return a table's bucket count, or None if it isn't bucketed."""
        return self.parts[table.name][0].buckets if table.name in self.parts else None

    def _published(
        self, written: Mapping[str, list[Part]], progress: Mapping[str, Any]
    ) -> Version:
        parts = {**self.parts, **written}
        next_version = Version(
            self.store, self.number + 1, parts, {**self.progress, **progress}
        )
        tables = {
            name: [part._asdict() for part in table_parts]
            for name, table_parts in parts.items()
        }
        record = json.dumps(
            {"tables": tables, "progress": next_version.progress}, indent=1
        ).encode()
        if not self.store.commits.write(
            _commit_file_name(next_version.number), record, replace=False
        ):
            raise CommitConflictError(
                f"{self.store.folder} already has a version {next_version.number}"
            )
        return next_version

    def _replaced(self, table: Table, rows: Rows) -> list[Part]:
        if isinstance(rows, DataFrame):
            active_rows = (
                rows.filter(~col(REMOVED)) if REMOVED in rows.columns else rows
            )
            rows = self.store.write(table, active_rows.to(table.schema))
        return [Part(self.store.path_of(rows), self.number + 1, 0)]

    def _extended(self, table: Table, rows: Rows) -> list[Part]:
        if table.name not in self.parts:
            return self._replaced(table, rows)
        if table.key:
            is_removed = col(REMOVED) if REMOVED in rows.columns else lit(False)
            rows = rows.withColumns(
                {REMOVED: is_removed, WRITTEN_IN: lit(self.number + 1)}
            )
        if isinstance(rows, DataFrame):
            rows = self.store.write(table, rows.to(_stored_schema(table)))
        delta_part = Part(self.store.path_of(rows), self.number + 1, 1)
        return [*self._folded(table), delta_part]

    def _folded(self, table: Table) -> list[Part]:
        """Return a table's parts, compacting every ``FOLD_SIZE`` with equal delta counts into one.

        This tiered compaction keeps both the number of parts and the write amplification
        logarithmic in the number of commits.
        """
        parts = self.parts[table.name]
        while len(parts) > FOLD_SIZE and parts[-FOLD_SIZE].changes == parts[-1].changes:
            older_parts = parts[:-FOLD_SIZE]
            to_compact = parts[-FOLD_SIZE:]
            path = self.store.path_of(
                self.store.write(table, self._net(table, to_compact))
            )
            parts = [
                *older_parts,
                Part(path, to_compact[-1].version, FOLD_SIZE * to_compact[-1].changes),
            ]
        return parts

    def _net(self, table: Table, delta_parts: list[Part]) -> DataFrame:
        rows = self._scan(table, delta_parts)
        if table.key and len(delta_parts) > 1:
            return get_latest_per_key(rows, table.key, [WRITTEN_IN])
        return rows

    def _scan(self, table: Table, parts: list[Part]) -> DataFrame:
        spark = self.store.spark
        schema = _stored_schema(table)
        if not parts:
            return spark.range(0).limit(0).to(schema)
        folders = [self.store.folder_at(part.path) for part in parts]
        if parts[0].buckets:
            return read_bucketed(spark, folders[0], schema, table.key, parts[0].buckets)
        return spark.read.schema(schema).parquet(*(folder.uri for folder in folders))


def _stored_schema(table: Table) -> StructType:
    if not table.key:
        return table.schema
    return build_schema(table.schema, **{REMOVED: BOOLEAN, WRITTEN_IN: LONG})


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
