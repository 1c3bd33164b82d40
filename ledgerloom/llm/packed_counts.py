"""Counts for billions of word pairs, stored as one packed row per shard instead of one per pair.

Each row is ``(shard, words, pairs, counts)``, with binary columns for the sorted 64-bit word
hashes, the pairs as indices into those hashes, and their counts. Sorted values are delta-encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerloom.llm.words import HASH_BASE, prefix_sums, splitmix64

SCHEMA = "shard int, words binary, pairs binary, counts binary"


class PairCounts(NamedTuple):
    """Bigram counts: ``(words[first[i]], words[second[i]])`` occurs ``counts[i]`` times."""

    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """The hash of each pair."""
        return hash_pairs(self.words[self.first], self.words[self.second])


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each pair."""
    return splitmix64(first * np.uint64(HASH_BASE) + second)


def sum_counts(
    df: DataFrame, count: Callable[[pa.RecordBatch], Iterable[PairCounts]], shards: int
) -> DataFrame:
    """Apply ``count`` to each batch of ``df`` and sum the pair counts, sharded by pair hash."""
    partial_counts_df = df.mapInArrow(partial(_partition_counts, count, shards), SCHEMA)
    partitioned_df = partial_counts_df.repartitionById(
        shards, "shard"
    ).sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(_merge_shard_counts, SCHEMA)


def unpack_counts(row: dict) -> PairCounts:
    """Deserialize the pair counts in a packed row."""
    words = unpack_sorted(row["words"])
    pairs = unpack_sorted(row["pairs"]).view(np.int64)
    return PairCounts(words, *np.divmod(pairs, len(words)), unpack(row["counts"]))


def get_shard_offsets(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return offsets into sorted ``keys``; shard ``s`` is ``keys[offsets[s]:offsets[s + 1]]``."""
    return _get_shard_ids(keys, shards).searchsorted(np.arange(shards + 1))


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending 64-bit integers."""
    return pack(np.diff(values.view(np.uint64), prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_sorted` as unsigned integers."""
    return np.cumsum(unpack(packed).view(np.uint64))


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative 64-bit integers, entropy-coding each byte plane separately."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(1).compressobj(planes.size)
    chunks = [bytes([width])]
    for plane in planes:
        chunks += stream.compress(plane.tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros(planes.shape[1], np.int64)
    for position, plane in enumerate(planes):
        values.view(np.uint8)[position::8] = plane
    return values


def _get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys >> 32).view(np.int64) * shards >> 32


def _serialize_shard(shard: int, pairs: PairCounts) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "words": [pack_sorted(pairs.words)],
            "pairs": [pack_sorted(pairs.first * len(pairs.words) + pairs.second)],
            "counts": [pack(pairs.counts)],
        }
    )


def _partition_counts(
    count: Callable[[pa.RecordBatch], Iterable[PairCounts]],
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for raw_counts in chain.from_iterable(map(count, batches)):
        pairs = _distinct(*raw_counts)
        shard_ids = _get_shard_ids(pairs.keys, shards).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = prefix_sums(np.bincount(shard_ids))
        for shard in np.flatnonzero(np.diff(offsets)).tolist():
            indices = order[offsets[shard] : offsets[shard + 1]]
            word_ids = np.append(pairs.first[indices], pairs.second[indices])
            unique_ids, inverse = np.unique(word_ids, return_inverse=True)
            shard_counts = PairCounts(
                pairs.words[unique_ids], *np.split(inverse, 2), pairs.counts[indices]
            )
            yield _serialize_shard(shard, shard_counts)


def _merge_shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge buffered counts once they outgrow the aggregate, bounding memory by distinct keys."""
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        partial_counts, num_pending = [], 0
        for part in map(unpack_counts, shard_rows):
            partial_counts.append(part)
            num_pending += len(part.counts)
            if num_pending > len(partial_counts[0].counts):
                partial_counts = [_sum_pair_counts(partial_counts)]
                num_pending = 0
        yield _serialize_shard(shard, _sum_pair_counts(partial_counts))


def _sum_pair_counts(partial_counts: list[PairCounts]) -> PairCounts:
    all_words, first, second, counts = map(np.concatenate, zip(*partial_counts))
    words, inverse = np.unique(all_words, return_inverse=True)
    word_offsets = prefix_sums(np.array([len(part.words) for part in partial_counts]))[
        :-1
    ]
    pair_offsets = np.repeat(
        word_offsets, [len(part.counts) for part in partial_counts]
    )
    return _distinct(
        words, inverse[first + pair_offsets], inverse[second + pair_offsets], counts
    )


def _distinct(
    words: np.ndarray, first: np.ndarray, second: np.ndarray, counts: np.ndarray
) -> PairCounts:
    """Deduplicate and sort pairs, summing their counts."""
    pairs, inverse = np.unique(first * len(words) + second, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    return PairCounts(words, *np.divmod(pairs, len(words)), totals)
