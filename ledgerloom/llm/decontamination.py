"""Detect benchmark contamination in a corpus using sliding-window SimHash.

Texts are split into shingles of case-folded words, weighted by character count to downweight runs
of function words. For each benchmark item length, a window of that many shingles slides over the
text. Windows whose SimHash is within a Hamming radius of an item's are candidates, which are then
verified by exact weighted Jaccard similarity.

Item lookup uses multi-index hashing (Norouzi et al., 2012): with ``radius // 2 + 1`` blocks, two
fingerprints within the radius differ by at most one bit in some block. Each block of an item is
indexed by its value and all single-bit flips of it, so no fingerprint within the radius is missed.

Windows are pruned before fingerprinting if too little of their weight occurs in the benchmark to
reach the similarity threshold. This bound skips nearly all the work without changing the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, octet_length, pmod, xxhash64

from ledgerloom.llm.batches import with_text_results
from ledgerloom.llm.tables import temp_column_name
from ledgerloom.llm.words import (
    HASH_BASE,
    HashLookup,
    TokenizedTexts,
    prefix_sums,
    concat_ranges,
    splitmix64,
)
from ledgerloom.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, distance: int, start: long, end: long>>"

# Number of windows fingerprinted per batch. Bounds task memory regardless of the input text.
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for benchmark leak detection.

    The defaults detect most items that had every tenth word changed or a quarter truncated. Two
    windows with similarity 0.5 differ in about 17 bits, so a smaller radius misses such items.

    ``block_bytes`` only affects performance: a larger benchmark is searched in blocks of about
    that size, with one corpus pass per block, which caps the size of the broadcast index.
    """

    shingle_words: int = 3
    radius: int = 19
    min_similarity: float = 0.5
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.radius < 64
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "shingles need a word, the radius 0..63 and the similarity (0, 1]"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return a row per matching ``documents(doc_id, text)`` and ``benchmark(item_id, text)`` pair.

    Each row has both ids, the ``similarity`` and Hamming ``distance`` of the best window (the
    earliest on ties), and that window's ``start`` and ``end`` as zero-based code point offsets.
    The full text is searched and windows are truncated at its end, so a text shorter than the
    item can still match.

    Texts and items that are null or shorter than a shingle produce no matches, nor do empty
    tables. Duplicate documents are each reported, duplicate items are reported once, and null ids
    are preserved. Other columns are ignored. The corpus is not shuffled.
    """
    texts = documents.select("doc_id", "text")
    block_results = []
    for items, is_last in _iter_benchmark_blocks(benchmark, config):
        leaks = _with_leaks(texts, "leaks", items, config).select(
            "doc_id", inline("leaks")
        )
        block_results.append(leaks if is_last else materialize(leaks, "leaks"))
    return reduce(DataFrame.union, block_results)


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows matched by :func:`find_leaks`, preserving all columns."""
    leaks_col = temp_column_name("leaks")
    for items, is_last in _iter_benchmark_blocks(benchmark, config):
        clean_docs = (
            _with_leaks(documents, leaks_col, items, config)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )
        documents = clean_docs if is_last else materialize(clean_docs, "clean")
    return documents


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[tuple[list[tuple], bool]]:
    """Yield ``(items, is_last)`` for each block of benchmark items."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    for block in range(num_blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).collect()
        yield [tuple(row) for row in rows], block == num_blocks - 1


def _with_leaks(
    df: DataFrame, output_col: str, items: list[tuple], config: LeakSearchConfig
) -> DataFrame:
    def find_batch_leaks(index: _BenchmarkIndex, texts: list[str]) -> dict[str, list]:
        return {output_col: index.leaks(texts)}

    return with_text_results(
        df,
        "text",
        f"{output_col} {_LEAKS_SCHEMA}",
        lambda: partial(find_batch_leaks, _BenchmarkIndex(items, config)),
    )


class Shingles:
    """Word shingles for a batch of texts. Text ``t`` spans ``bounds[t]`` to ``bounds[t + 1]``."""

    def __init__(self, texts: Sequence[str], size: int):
        self.words = words = TokenizedTexts.folded(texts)
        self.counts = np.maximum(words.counts - size + 1, 0)
        self.bounds = prefix_sums(self.counts)
        self.first_word = concat_ranges(
            words.bounds[:-1], words.bounds[:-1] + self.counts
        )
        self.text_of = words.text_of[self.first_word]
        hashes = np.zeros(len(self.first_word), np.uint64)
        for offset in range(size):
            hashes = (
                hashes * np.uint64(HASH_BASE) + words.hashes[offset:][self.first_word]
            )
        self.hashes = splitmix64(hashes)
        cumulative_chars = prefix_sums(words.ends - words.starts)
        self.weights = (
            cumulative_chars[size:][self.first_word] - cumulative_chars[self.first_word]
        )

    def votes(self, indices: np.ndarray) -> np.ndarray:
        """Return each shingle's signed weight per hash bit: positive if set, otherwise negative."""
        bits = np.unpackbits(self.hashes[indices].view(np.uint8)).reshape(-1, 64)
        return (2 * bits.view(np.int8) - 1) * self.weights[indices, None].astype(
            np.int32
        )

    def fingerprints(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute the SimHash of each window. Windows must be sorted by start position."""
        max_stops = np.maximum.accumulate(stops)
        covered = concat_ranges(
            np.maximum(starts, np.append(0, max_stops[:-1])), max_stops
        )
        cumulative_votes = prefix_sums(self.votes(covered))
        offsets = covered.searchsorted(starts)
        return _pack_fingerprints(
            cumulative_votes[offsets + stops - starts] - cumulative_votes[offsets]
        )

    def bag(self, start: int, stop: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        for key, weight in zip(
            self.hashes[start:stop].tolist(), self.weights[start:stop].tolist()
        ):
            bag[key] = bag.get(key, 0) + weight
        return bag


class _BenchmarkIndex:
    """A block of benchmark items, indexed by shingle and by (length, fingerprint block)."""

    def __init__(self, items: Sequence[tuple[int, str]], config: LeakSearchConfig):
        self._search = config
        self._ids = [item_id for item_id, _ in items]
        self._items = shingles = Shingles(
            [text for _, text in items], config.shingle_words
        )
        self._lengths = np.unique(shingles.counts[shingles.counts > 0])
        self._longest = int(self._lengths.max(initial=0))

        unique_hashes, hash_indices = np.unique(shingles.hashes, return_inverse=True)
        item_weights = np.diff(prefix_sums(shingles.weights)[shingles.bounds])
        self._known = HashLookup(unique_hashes)
        self._lightest_item = np.full(len(unique_hashes), np.inf)
        np.minimum.at(self._lightest_item, hash_indices, item_weights[shingles.text_of])

        vote_sums = [
            shingles.votes(np.arange(*span)).sum(0)
            for span in pairwise(shingles.bounds)
        ]
        self._prints = _pack_fingerprints(np.array(vote_sums))
        num_blocks = config.radius // 2 + 1
        self._tables = []
        for low, high in pairwise(
            64 * block // num_blocks for block in range(num_blocks + 1)
        ):
            mask = np.uint64((1 << high) - (1 << low))
            bit_flips = np.array(
                [0, *(1 << bit for bit in range(low, high))], np.uint64
            )
            keys = _compute_block_keys(
                self._prints ^ bit_flips[:, None], mask, shingles.counts
            ).ravel()
            order = np.argsort(keys)
            self._tables.append((mask, keys[order], order % max(len(items), 1)))

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the best verified window for each item found in each text."""
        shingles = Shingles(texts, self._search.shingle_words)
        best_matches = {}
        get_item_bag = cache(
            lambda item_idx: self._items.bag(
                *self._items.bounds[item_idx : item_idx + 2]
            )
        )
        for start, stop, item_idx, distance in self._candidates(shingles):
            window_bag = shingles.bag(start, stop)
            item_bag = get_item_bag(item_idx)
            overlap = (window_bag & item_bag).total()
            similarity = overlap / (window_bag.total() + item_bag.total() - overlap)
            if similarity >= self._search.min_similarity:
                match = (-similarity, start, stop, distance)
                key = (shingles.text_of[start], item_idx)
                best_matches[key] = min(best_matches.get(key, match), match)
        leaks = [[] for _ in texts]
        for (text_idx, item_idx), (
            neg_similarity,
            start,
            stop,
            distance,
        ) in best_matches.items():
            last_word = shingles.first_word[stop - 1] + self._search.shingle_words - 1
            span = shingles.words.span(
                shingles.first_word[start], last_word, texts[text_idx]
            )
            leaks[text_idx].append(
                (self._ids[item_idx], -neg_similarity, distance, *span)
            )
        return leaks

    def _candidates(self, shingles: Shingles) -> Iterator[list[int]]:
        """Yield ``(start, stop, item_idx, distance)`` for windows within the radius of an item."""
        hits, hash_indices = self._known.find(shingles.hashes)
        cumulative_hit_weight = prefix_sums(shingles.weights[hits])
        cumulative_weight = prefix_sums(shingles.weights)

        def can_meet_threshold(
            starts: np.ndarray, stops: np.ndarray, min_union: np.ndarray
        ) -> np.ndarray:
            max_overlap = (
                cumulative_hit_weight[hits.searchsorted(stops)]
                - cumulative_hit_weight[hits.searchsorted(starts)]
            )
            return max_overlap / min_union >= self._search.min_similarity

        max_length = self._longest
        seeds = hits[
            can_meet_threshold(
                hits - max_length, hits + max_length, self._lightest_item[hash_indices]
            )
        ]
        min_starts = np.maximum(
            seeds - max_length + 1, shingles.bounds[shingles.text_of[seeds]]
        )
        all_starts = concat_ranges(
            np.maximum(min_starts, np.append(0, seeds + 1)[:-1]), seeds + 1
        )
        batch_size = max(_WINDOW_BATCH_SIZE // max(len(self._lengths), 1), 1)
        for offset in range(0, len(all_starts), batch_size):
            starts, lengths = np.meshgrid(
                all_starts[offset : offset + batch_size], self._lengths, indexing="ij"
            )
            stops = np.minimum(
                starts + lengths, shingles.bounds[shingles.text_of[starts] + 1]
            )
            keep = can_meet_threshold(
                starts, stops, cumulative_weight[stops] - cumulative_weight[starts]
            )
            if keep.any():
                starts, stops, lengths = starts[keep], stops[keep], lengths[keep]
                fingerprints = shingles.fingerprints(starts, stops)
                windows, items, distances = self._within_radius(fingerprints, lengths)
                yield from np.column_stack(
                    (starts[windows], stops[windows], items, distances)
                ).tolist()

    def _within_radius(
        self, fingerprints: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return window indices, item indices and distances of same-length pairs within radius."""
        pairs = []
        for mask, keys, item_indices in self._tables:
            probes = _compute_block_keys(fingerprints, mask, lengths)
            starts = keys.searchsorted(probes)
            stops = keys.searchsorted(probes, side="right")
            windows = np.repeat(np.arange(len(fingerprints)), stops - starts)
            items = item_indices[concat_ranges(starts, stops)]
            in_radius = (
                np.bitwise_count(fingerprints[windows] ^ self._prints[items])
                <= self._search.radius
            )
            pairs.append(windows[in_radius] * len(self._ids) + items[in_radius])
        windows, items = np.divmod(np.unique(np.concatenate(pairs)), len(self._ids))
        return (
            windows,
            items,
            np.bitwise_count(fingerprints[windows] ^ self._prints[items]),
        )


def _pack_fingerprints(vote_sums: np.ndarray) -> np.ndarray:
    return np.packbits(vote_sums > 0).view(np.uint64)


def _compute_block_keys(
    fingerprints: np.ndarray, mask: np.uint64, lengths: np.ndarray
) -> np.ndarray:
    return (fingerprints & mask) ^ (lengths.view(np.uint64) * np.uint64(HASH_BASE))
