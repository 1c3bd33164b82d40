"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into ``max_distance + key_blocks`` blocks. Two fingerprints within Hamming
distance ``max_distance`` match on at least ``key_blocks`` blocks, so joining on every combination
of that many blocks finds all such pairs (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007).

Fingerprints are deduplicated before the join. Skewed buckets are split into tiles, each tile pair
is compared independently, and tasks emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from ledgerloom.llm.batches import with_text_results
from ledgerloom.llm.tables import replicate_rows
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.skew import HotKeys, salted_join
from ledgerloom.scratch import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for computing and matching SimHash fingerprints.

    ``key_blocks`` and ``tile_rows`` affect only performance. At distance 4, two key blocks give 15
    buckets per fingerprint with 21-bit keys, three give 35 with 27 bits, and four give 70 with 32.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_blocks: int = 2
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.key_blocks, self.tile_rows) < 1:
            raise ValueError("shingles, keys and tiles can't be empty")
        if not 0 <= self.max_distance <= 64 - self.key_blocks:
            raise ValueError("a fingerprint has only 64 bits to cut into blocks")

    def sized_for(self, num_fingerprints: int) -> SimHashConfig:
        """Return an equivalent config with keys long enough that random collisions fit in one tile.

        With a fixed key length, comparisons would grow quadratically with corpus size.
        """
        for key_blocks in range(self.key_blocks, 64 - self.max_distance + 1):
            if num_fingerprints <= self.tile_rows * 2 ** (
                64 * key_blocks / (self.max_distance + key_blocks)
            ):
                break
        return replace(self, key_blocks=key_blocks)

    def masks(self) -> list[int]:
        """Return a signed 64-bit mask for each combination of key blocks."""
        num_blocks = self.max_distance + self.key_blocks
        boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
        block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        masks = [
            sum(combination)
            for combination in combinations(block_masks, self.key_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``documents(doc_id, text)``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing; ties leave it unset. Texts shorter than a shingle form a
    single shingle, and long texts are not truncated. Null and empty texts have fingerprint 0, which
    is matched like any other. ``component_id`` is the minimum id in the connected component, and is
    null only if all its ids are null. Duplicate rows are preserved, empty input yields empty
    output, and other columns are ignored.
    """
    fingerprints_df, clusters_df = _cluster_documents(documents, config)
    members_df = salted_join(
        fingerprints_df,
        clusters_df,
        ["fingerprint"],
        HotKeys.find(fingerprints_df, "fingerprint"),
        "inner",
    )
    return members_df.selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster found by :func:`find_near_duplicates`.

    All columns are preserved regardless of name. Identical rows are deduplicated, and a row with a
    null id is kept only if its cluster has no non-null id.
    """
    _, clusters_df = _cluster_documents(documents, config)
    representatives_df = clusters_df.selectExpr(
        "leader AS identity", "1 AS copies"
    ).distinct()
    return replicate_rows(documents, _row_key(), representatives_df)


def build_fingerprint_edges(
    fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Build ``(node, other)`` edges on distinct fingerprints, preserving the match components."""
    blocking_keys = array(
        *(col("fingerprint").bitwiseAND(lit(mask)) for mask in config.masks())
    )
    entries_df = fingerprints.select(
        "fingerprint", posexplode(blocking_keys).alias("choice", "key")
    )
    entries_df = entries_df.selectExpr(
        "fingerprint",
        "xxhash64(choice, key) AS bucket",
        "pmod(hash(fingerprint), 64) AS salt",
    )
    # Replicate each bucket's size per salt present, so the join sends no task an entire bucket.
    bucket_sizes_df = entries_df.groupBy("bucket").agg(
        count("*").alias("size"), expr("bit_or(shiftleft(1L, salt))").alias("salts")
    )
    tile_counts_df = (
        bucket_sizes_df.filter("size > 1")
        .selectExpr(
            "*",
            "explode(filter(sequence(0, 63), bit -> getbit(salts, bit) = 1)) AS salt",
        )
        .select("bucket", "salt", ceil(col("size") / config.tile_rows).alias("tiles"))
    )
    tile_pairs_df = entries_df.join(tile_counts_df, ["bucket", "salt"]).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    cells_df = tile_pairs_df.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )
    partitioned_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    return partitioned_df.mapInArrow(
        partial(_verify_candidates, config.max_distance), "node long, other long"
    )


def _row_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("content"))


def _cluster_documents(
    documents: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(identity, fingerprint)`` per row and ``(fingerprint, leader)`` per fingerprint."""
    keyed_df = documents.select(_row_key().alias("identity"), "text")
    hashed_df = with_text_results(
        keyed_df,
        "text",
        "fingerprint long",
        lambda: partial(_compute_fingerprints, config.shingle_words),
    )
    fingerprints_df = materialize(hashed_df.drop("text"), "fingerprints")
    min_row_key = F.min(struct(isnull("identity.doc_id").alias("unnamed"), "identity"))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_row_key.alias("first")),
        "fingerprints",
    )
    components_df = connected_components(
        build_fingerprint_edges(distinct_df, config.sized_for(distinct_df.count()))
    )
    members_df = distinct_df.join(
        components_df, distinct_df.fingerprint == components_df.node, "left"
    ).selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    representatives_df = members_df.groupBy("root").agg(
        F.min("first")["identity"].alias("leader")
    )
    clusters_df = salted_join(
        members_df,
        representatives_df,
        ["root"],
        HotKeys.find(components_df, "root"),
        "inner",
    )
    return fingerprints_df, clusters_df.select("fingerprint", "leader")


def _compute_fingerprints(
    shingle_words: int, texts: list[str]
) -> dict[str, np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shifted_words = [
            words[offset:] for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return {"fingerprint": np.packbits(majority_bits).view(np.int64)}


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidates sorted by cell, buffering each batch's last cell as it may span batches."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _build_spanning_forest(
            cells[:last_cell_start], fingerprints[:last_cell_start], max_distance
        )
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield _build_spanning_forest(cells, fingerprints, max_distance)


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs of rows within each cell and return at most one edge per fingerprint."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    cell_ends = np.searchsorted(cells, cells, side="right")
    rows, offset = np.arange(len(cells)), 1
    while len(rows := rows[rows + offset < cell_ends[rows]]):
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_roots(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(nodes[roots] != nodes)
    return pa.record_batch({"node": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link each pair's larger root to the smaller and compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
