"""Tests for the read and write order of many small files. File contents are synthetic."""

import os
from itertools import groupby

from pyspark import TaskContext

from ledgerloom.schemas import RECEIPT_FILES
from ledgerloom.sources.calls import default_num_partitions
from ledgerloom.sources.documents import (
    read_receipt_folder,
    read_registered_receipts,
    unpack_receipt_folder,
)
from ledgerloom.sources.folder import Folder
from tests.builders import read_file_tree, make_df, values
from tests.fakes import read_trace

FILE_NAMES = [f"{number % 20}_receipts/{number}" for number in range(200)]


def make_traced_folder(spark, path, trace):
    """Return a Folder that logs the partition ID, action and file name of each file access."""

    def log_access(action, name):
        with trace.open("a") as file:
            file.write(f"{TaskContext.get().partitionId()} {action} {name}\n")

    class TracedFolder(Folder):
        def read_ahead(self, name):
            log_access("ahead", name)
            Folder.read_ahead(self, name)

        def read(self, name):
            log_access("read", name)
            return Folder.read(self, name)

        def write(self, name, content, *, replace):
            log_access("write", name)
            return Folder.write(self, name, content, replace=replace)

    return TracedFolder(Folder.at(spark, path).uri)


def get_steps_sorted_by_task(trace):
    return sorted(map(str.split, read_trace(trace)), key=lambda step: int(step[0]))


def test_unpacking_export_groups_writes_by_directory(spark, tmp_path, trace):
    rows = [
        {"receipt_path": f"/old/{name}", "content": name.encode()}
        for name in FILE_NAMES
    ]
    folder = make_traced_folder(spark, tmp_path, trace)

    unpack_receipt_folder(make_df(spark, RECEIPT_FILES, rows), folder, "/old")

    write_groups = list(
        groupby(
            (task, os.path.dirname(name))
            for task, _, name in get_steps_sorted_by_task(trace)
        )
    )
    assert len(write_groups) < 20 + default_num_partitions(spark)
    assert read_file_tree(tmp_path) == {name: name.encode() for name in FILE_NAMES}


def test_receipts_are_prefetched_and_read_in_mtime_order(spark, tmp_path, trace):
    for mtime, name in enumerate(FILE_NAMES):
        Folder.at(spark, tmp_path).write(name, name.encode(), replace=True)
        os.utime(tmp_path / name, (mtime, mtime))

    content_by_path = dict(
        values(read_receipt_folder(spark, make_traced_folder(spark, tmp_path, trace)))
    )

    assert content_by_path == {
        f"{tmp_path}/{name}": name.encode() for name in FILE_NAMES
    }
    steps = get_steps_sorted_by_task(trace)
    assert [name for _, action, name in steps if action == "read"] == FILE_NAMES
    phases = [action for action, _ in groupby(action for _, action, _ in steps)]
    assert phases == ["ahead", "read"] * default_num_partitions(spark)


def test_registered_paths_without_mtime_are_omitted_if_missing_and_null_if_outside(
    spark, tmp_path
):
    Folder.at(spark, tmp_path).write("a/present", b"1", replace=True)
    paths = [f"{tmp_path}/{name}" for name in ("a/present", "a/absent", "../outside")]
    registry_df = make_df(
        spark, RECEIPT_FILES, ({"receipt_path": path} for path in paths)
    )

    content_by_path = dict(values(read_registered_receipts(registry_df, tmp_path)))

    assert content_by_path == {paths[0]: b"1", paths[2]: None}
