"""Corpus pipeline: language identification, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import drop_leaks
from ledgerloom.llm.language import drop_unidentified, train_dictionaries
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.queries import SHARDS, build_standard_mix
from ledgerloom.llm.sharding import assign_shards, build_uniform_tree
from ledgerloom.llm.tables import read_table, read_texts
from ledgerloom.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents unambiguously identified as one of the languages in the ``lang`` column.

    Texts that are null, contain no letters or tie between languages are dropped. If no row has a
    language label, all texts containing a letter are kept. A row's own ``lang``, null or not, is
    neither checked nor modified, and duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each SimHash group.

    Null and empty texts form a single group, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mix.

    Null counts as a source, texts with no words are dropped, and duplicate rows are treated as
    separate documents.
    """
    return build_standard_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same id, including null, are assigned the same shard and distinct slots.
    """
    return assign_shards(docs, build_uniform_tree(SHARDS))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
