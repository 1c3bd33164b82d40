"""Bucketed Parquet tables that avoid a shuffle when joined on the bucket key.

Spark keeps bucketing metadata only in its catalog. A folder is registered as an external table
whenever it is missing from the session's catalog, so no persistent metastore is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.folder import Folder


def write_bucketed(
    df: DataFrame, folder: Folder, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket, sorted by ``keys``, to a new folder."""
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(_table_name(folder), format="parquet", path=folder.uri)


def read_bucketed(
    spark: SparkSession,
    folder: Folder,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a table written by :func:`write_bucketed` with the same ``keys`` and ``num_buckets``."""
    name = _table_name(folder)
    columns = ", ".join(keys)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION :uri",
            {"uri": folder.uri},
        )
    return spark.table(name)


def _table_name(folder: Folder) -> str:
    return f"ledgerloom_{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri).hex}"
