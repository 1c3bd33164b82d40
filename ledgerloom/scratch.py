"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that produced it, cuts the lineage of iterative jobs, and
tells the planner its true size. Every table gets a new folder; nothing is overwritten.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique scratch folder accessible to all executors."""
    return Folder.at(spark, _shared_root(spark)) / f"{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and return a DataFrame backed by the written files."""
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch folder when the context exits."""
    folder = new_scratch_folder(rows.sparkSession, purpose)
    folder.create()
    try:
        yield _write_and_read_back(rows, folder / "rows")
    finally:
        filesystem, path = folder.resolved
        filesystem.delete_dir(path)


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()
