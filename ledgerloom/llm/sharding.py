"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the hash of the key and its
own name, with its weight as the rate. The lowest score wins (Weil et al., "CRUSH", 2006). Sibling
scores are independent, so a weight change only moves rows into or out of the changed subtrees.

A tree may contain *spare* shards, which have weight but accept no rows. When a row maps to a spare,
that region's score is increased by a new draw and placement is retried from the lowest-scoring
region. Activating a spare changes no draws, so it takes its share of rows from all other shards
and no rows move anywhere else.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from ledgerloom.llm.ordering import hash_bucket, with_prefix_sum
from ledgerloom.llm.words import HASH_BASE, splitmix64


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Active shards receive rows in proportion to their weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    spare: bool = False


@dataclass(frozen=True)
class _Node:
    seed: int
    weight: float
    children: tuple[_Node, ...]
    shard: Shard | None


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equal-weight shards ``0`` to ``num_shards - 1``, padding the last region with spares.

    Increasing the shard count by one only moves rows into the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            spare=n >= num_shards,
        )
        for n in range(math.ceil(num_shards / shards_per_region) * shards_per_region)
    ]


def get_shard_id(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are hashed as strings, and null is a valid key."""
    if all(shard.spare for shard in tree) or not all(
        0 < s.weight < math.inf for s in tree
    ):
        raise ValueError("a tree needs positive weights and a shard in service")
    if len({shard.number for shard in tree if shard.number >= 0}) < len(tree):
        raise ValueError("shard numbers must be distinct and not negative")
    regions = _build_subtrees(sorted(tree, key=_get_shard_path), depth=1)

    @arrow_udf("int")
    def descend_tree(hashes: pa.Array) -> pa.Array:
        return pa.array(_map_keys_to_shards(regions, hashes.to_numpy().view(np.uint64)))

    return descend_tree(xxhash64(key.cast("string")))


def assign_shards(
    documents: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    The shard depends only on ``key_col`` and the tree. Slots are ordered by a hash of the key,
    which randomizes the order within a shard, and each shard is numbered by many tasks in parallel.
    Rows with the same key, including null, share a shard and get adjacent slots in arbitrary order.
    Text is not used, and empty input gives empty output. Other columns pass through, but those with
    the same names as the outputs are overwritten.
    """
    key_string = col(key_col).cast("string")
    slot_hash = xxhash64(lit("slot"), key_string)
    return with_prefix_sum(
        documents.withColumn("shard", get_shard_id(key_string, tree)),
        "slot",
        lit(1),
        group=col("shard"),
        piece=hash_bucket(documents.sparkSession, slot_hash),
        order=[slot_hash, key_string],
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _get_shard_path(shard: Shard) -> tuple[str, str, int]:
    return shard.region, shard.rack, shard.number


def _build_subtrees(shards: Sequence[Shard], depth: int) -> tuple[_Node, ...]:
    nodes = []
    for path, group in groupby(shards, lambda shard: _get_shard_path(shard)[:depth]):
        leaves = list(group)
        seed = xxhash.xxh64_intdigest(repr(path).encode())
        weight = sum(s.weight for s in leaves)
        if path == _get_shard_path(leaves[0]):
            nodes.append(_Node(seed, weight, (), leaves[0]))
        else:
            nodes.append(_Node(seed, weight, _build_subtrees(leaves, depth + 1), None))
    return tuple(nodes)


def _map_keys_to_shards(regions: Sequence[_Node], keys: np.ndarray) -> np.ndarray:
    shard_ids = np.full(len(keys), -1, np.int32)
    hashes = np.tile(keys, (len(regions), 1))
    scores = np.array([_compute_rendezvous_score(region, keys) for region in regions])
    while len(unassigned := np.flatnonzero(shard_ids < 0)):
        best_region = scores[:, unassigned].argmin(axis=0)
        for index in np.unique(best_region):
            rows = unassigned[best_region == index]
            shard_ids[rows] = _descend(regions[index], hashes[index, rows])
            hashes[index, rows] += np.uint64(HASH_BASE)
            scores[index, rows] += _compute_rendezvous_score(
                regions[index], hashes[index, rows]
            )
    return shard_ids


def _descend(node: _Node, hashes: np.ndarray) -> np.ndarray:
    """Return the shard number under ``node`` that each hash maps to, or -1 for a spare."""
    if node.shard:
        return np.full(len(hashes), -1 if node.shard.spare else node.shard.number)
    shard_ids = np.empty(len(hashes), np.int32)
    best_child = np.argmin(
        [_compute_rendezvous_score(child, hashes) for child in node.children], axis=0
    )
    for index in np.unique(best_child):
        shard_ids[best_child == index] = _descend(
            node.children[index], hashes[best_child == index]
        )
    return shard_ids


def _compute_rendezvous_score(node: _Node, hashes: np.ndarray) -> np.ndarray:
    uniform = ((splitmix64(hashes ^ np.uint64(node.seed)) >> 11) + 1) / 2.0**53
    return -np.log(uniform) / node.weight
