"""File-level access to a folder on a shared disk, HDFS or an object store.

Spark's writers choose their own file names, and its readers skip empty and hidden files. Snapshots,
receipts and commit records need exact names, so they go through this class instead.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from typing import BinaryIO, NamedTuple

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Matches the hidden temporary files created by :meth:`Folder.write`.
TEMP_FILE_PATTERN = r"(^|/)\.[0-9a-f]{32}\.part$"

_LOCAL_URI_PREFIX = "file://"

# The OS's own readahead covers the rest of a larger file.
_READ_AHEAD_BYTES = 128 << 10


class Entry(NamedTuple):
    """A file or subfolder. ``name`` is its path relative to the folder."""

    name: str
    is_folder: bool


@dataclass(frozen=True)
class Folder:
    """A folder, identified by a URI that Spark and Python resolve identically on any executor."""

    uri: str

    @staticmethod
    def at(spark: SparkSession, location: Location) -> Folder:
        """Resolve ``location`` as Spark does, using the default file system if it has no scheme."""
        if isinstance(location, Folder):
            return location
        uri = os.fspath(location)
        if not re.match(r"file:|[a-z][a-z0-9+.-]*://", uri):
            default_fs = spark.sparkContext._jsc.hadoopConfiguration().get(
                "fs.defaultFS"
            )
            uri = default_fs.rstrip("/") + os.path.abspath(uri)
        return Folder(re.sub(r"^file:/+", _LOCAL_URI_PREFIX + "/", uri).rstrip("/"))

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    def __str__(self) -> str:
        """Return the absolute path if the folder is on a mounted disk, otherwise its URI."""
        return self.uri.removeprefix(_LOCAL_URI_PREFIX)

    @property
    def is_mounted(self) -> bool:
        """Whether the folder is accessed through the OS rather than a storage client."""
        return self.uri.startswith(_LOCAL_URI_PREFIX)

    @cached_property
    def resolved(self) -> tuple[fs.FileSystem, str]:
        """The Arrow file system that holds the folder, and the folder's path on it."""
        if self.is_mounted:
            return fs.LocalFileSystem(), str(self)
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it doesn't exist, including missing parents."""
        filesystem, path = self._locate(subfolder) if subfolder else self.resolved
        filesystem.create_dir(path)

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        filesystem, path = self._locate(name)
        is_symlink = self.is_mounted and os.path.islink(path)
        return is_symlink or filesystem.get_file_info(path).type != fs.FileType.NotFound

    def read(self, name: str) -> bytes:
        """Return a file's raw bytes, without decompression."""
        filesystem, path = self._locate(name)
        if self.is_mounted:
            with open(path, "rb", buffering=0) as file:
                return file.read()
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def read_ahead(self, name: str) -> None:
        """Ask the OS to prefetch a file asynchronously. Errors surface only on the actual read."""
        if not (self.is_mounted and hasattr(os, "posix_fadvise")):
            return
        with suppress(OSError):
            fd = os.open(self._locate(name)[1], os.O_RDONLY | os.O_NONBLOCK)
            try:
                os.posix_fadvise(fd, 0, _READ_AHEAD_BYTES, os.POSIX_FADV_WILLNEED)
            finally:
                os.close(fd)

    def written_at(self, name: str) -> int | None:
        """Return the mtime of a file on a mounted disk in nanoseconds, or None if unavailable."""
        try:
            return os.lstat(self._locate(name)[1]).st_mtime_ns
        except OSError:
            return None

    def write(self, name: str, content: bytes, *, replace: bool) -> bool:
        """Write a file via a hidden temporary file, so readers never see a partial write.

        Returns False and keeps the existing file if there is one and ``replace`` is False.
        """
        filesystem, path = self._locate(name)
        temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.part"
        renamed = False
        try:
            with self._new_file(temp_path) as stream:
                stream.write(content)
            if not replace and self.is_mounted:
                # Unlike a rename, a hard link can't overwrite a concurrent writer's file.
                with suppress(OSError):
                    os.link(temp_path, path)
                    return True
            if replace or not self.exists(name):
                filesystem.move(temp_path, path)
                renamed = True
            return renamed
        finally:
            if not renamed:
                with suppress(OSError):
                    filesystem.delete_file(temp_path)

    def write_unreadable(self, name: str) -> None:
        """Create an unreadable placeholder at an unused name (a symlink loop on a mounted disk)."""
        filesystem, path = self._locate(name)
        filesystem.create_dir(posixpath.dirname(path) if self.is_mounted else path)
        if not self.exists(name):
            os.symlink(posixpath.basename(path), path)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file without overwriting the destination. This operation is idempotent."""
        (filesystem, path), (_, new_path) = self._locate(name), self._locate(new_name)
        if not self.exists(new_name):
            filesystem.create_dir(posixpath.dirname(new_path))
            filesystem.move(path, new_path)
        elif self.exists(name):
            raise FileExistsError(f"{new_name!r} is taken in {self}")

    def entries(self, subfolder: str = "") -> Iterator[Entry]:
        """Yield the direct children of the folder or a subfolder, or nothing if it is missing."""
        filesystem, root = self.resolved
        path = posixpath.join(root, subfolder)
        if not self.is_mounted:
            for info in filesystem.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                yield Entry(posixpath.join(subfolder, info.base_name), not info.is_file)
            return
        with suppress(FileNotFoundError), os.scandir(path) as listing:
            for entry in listing:
                name = posixpath.join(subfolder, entry.name)
                yield Entry(name, entry.is_dir(follow_symlinks=False))

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if "\0" in name or any(part in ("", ".", "..") for part in name.split("/")):
            raise PermissionError(f"{name!r} is not a name inside {self}")
        filesystem, root = self.resolved
        return filesystem, f"{root}/{name}"

    def _new_file(self, path: str) -> BinaryIO | NativeFile:
        """Open a file for writing, creating its folder only if missing (mkdir locks the parent)."""
        filesystem, _ = self.resolved
        if self.is_mounted:
            # Arrow stream setup is a significant overhead for small files on a mounted disk.
            open_stream = partial(open, path, "wb")
        else:
            open_stream = partial(filesystem.open_output_stream, path, compression=None)
        try:
            return open_stream()
        except FileNotFoundError:
            filesystem.create_dir(posixpath.dirname(path))
            return open_stream()


Location = str | os.PathLike | Folder
