"""Perplexity-based quality filter using an interpolated modified Kneser-Ney bigram model.

Smoothing follows Chen and Goodman (1998): three discounts per order estimated from the counts of
counts, continuation counts for unigrams, and a uniform base distribution.

Unigrams and bigrams are keyed by their 64-bit hashes and are never pruned. A text's log-probability
is a baseline that treats every word as unseen, plus a term for each unigram and bigram found in the
training data. A unigram term combines the word's continuation probability and back-off weight; a
bigram term adds the contribution of the bigram's own count.

Terms are sharded by hash, so the bigrams of frequent words do not cause skew. During scoring, each
block of documents sends its distinct n-gram keys, sorted and packed, to the matching shards, which
return one partial sum per document. No per-word data is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.batches import get_byte_sizes, iter_text_slices
from ledgerloom.llm.packed_counts import (
    PairCounts,
    pack,
    pack_sorted,
    hash_pairs,
    get_shard_offsets,
    sum_counts,
    unpack,
    unpack_counts,
    unpack_sorted,
)
from ledgerloom.llm.words import TokenizedTexts, prefix_sums
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.scratch import materialize, temporary_table
from ledgerloom.session import preferring
from ledgerloom.sources.calls import default_num_partitions

# Vocabulary size for the uniform distribution, unless the training vocabulary plus one is larger.
VOCABULARY_SIZE = 1 << 21

# Token that marks the start and end of every text.
BOUNDARY_TOKEN = 0

# Target sizes: training text per count shard, scored text per lookup task, and text that a task
# converts to bigrams at a time.
SHARD_BYTES = 24 << 20
LANE_BYTES = 128 << 20
BLOCK_BYTES = 10 << 20

# Input larger than ``PASS_BYTES`` is scored in up to ``PASSES`` sequential passes, so that only
# one pass's shuffle files are on disk at a time.
PASS_BYTES = 24 << 20
PASSES = 8

# Quantiles are accurate to one bin; perplexities within a bin differ by at most 0.1%.
BINS_PER_NAT = 1_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Row indices of the per-word statistics: occurrences as a context, number of distinct successors
# seen 1, 2, 3, 4 and 5+ times, and number of distinct predecessors.
_USES = 0
_FOLLOWERS = slice(1, 6)
_PREDECESSORS = 6
_STATISTICS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "sender": pa.int32(),
        "words": pa.binary(),
        "statistics": pa.binary(),
        "census": pa.list_(pa.int64()),
    }
)


class Smoothing(NamedTuple):
    """Bigram and unigram discounts, the distinct bigram count, and the unseen-word probability."""

    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int
    unseen: float

    def backoff(self, statistics: np.ndarray) -> np.ndarray:
        """Return each context word's back-off weight: the mass reserved for the lower order."""
        discounted_mass = (
            self.pair_discounts[[1, 2, 3, 3, 3], None] * statistics[_FOLLOWERS]
        )
        return discounted_mass.sum(axis=0) / statistics[_USES]

    def continuation(self, statistics: np.ndarray) -> np.ndarray:
        """Return each word's continuation (lower-order) probability."""
        counts = statistics[_PREDECESSORS]
        return (
            counts - self.word_discounts[np.minimum(counts, 3)]
        ) / self.pairs + self.unseen


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: one row of packed ``terms`` per shard, and the unseen-word probability."""

    terms: DataFrame
    shards: int
    unseen: float


def train_kneser_ney(training_df: DataFrame) -> KneserNeyModel:
    """Train a bigram model on ``training_df(text)``, tokenizing on ASCII whitespace.

    Null and empty texts are ignored, and duplicate rows count each time. With no text the model is
    uniform. If the counts of counts yield no valid discounts, they default to 0.5, 1 and 1.5.
    """
    spark = training_df.sparkSession
    texts = training_df.select(col("text").cast("string"))
    shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(_count_text_bytes(texts) / SHARD_BYTES),
    )
    schema = from_arrow_schema(_STATISTICS_SCHEMA)
    with (
        preferring(spark, _SHUFFLE_CLEANUP_CONF),
        temporary_table(
            sum_counts(texts, _count_pairs, shards), "pair-counts"
        ) as counts,
    ):
        partial_stats = counts.mapInArrow(
            partial(_compute_partial_word_statistics, shards), schema
        )
        word_stats = partial_stats.repartitionById(shards, "shard").mapInArrow(
            _aggregate_word_statistics, schema
        )
        with temporary_table(word_stats, "word-totals") as totals:
            smoothing = _estimate_smoothing(totals)
            counts_and_totals = counts.unionByName(totals, allowMissingColumns=True)
            terms = counts_and_totals.repartitionById(shards, "shard").mapInArrow(
                partial(_compute_terms, smoothing),
                "shard int, keys binary, terms binary",
            )
            return KneserNeyModel(materialize(terms, "terms"), shards, smoothing.unseen)


def score_perplexity(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``(doc_id, lang, n_words, perplexity)`` per row of ``documents(doc_id, lang, text)``.

    All words are scored, as is the end-of-text token. Perplexity is null for texts that are null or
    have no words. Duplicate rows and null ids are each scored; other columns are ignored.
    """
    texts = documents.select("doc_id", "lang", col("text").cast("string"))
    total_bytes = _count_text_bytes(texts)
    num_passes = min(PASSES, math.ceil(total_bytes / PASS_BYTES))
    # Replicate each shard across several tasks if the corpus is much larger than the training data.
    num_replicas = math.ceil(total_bytes / (num_passes * model.shards * LANE_BYTES))
    pass_id = pmod(xxhash64("doc_id"), lit(num_passes))
    with preferring(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        scores = [
            _score_texts(texts.where(pass_id == i), model, num_replicas)
            for i in range(num_passes)
        ]
    return reduce(lambda left, right: left.union(right), scores)


def threshold_by_language(scores: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add ``threshold``, the perplexity ``quantile`` for the row's ``lang``, and a ``kept`` flag.

    A null language forms its own group. Ties at the quantile are all kept; rows with a null
    perplexity never are. Existing columns with the same names as the outputs are overwritten.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must lie in (0, 1]")
    # Each task counts rows per bin, so the aggregation buffer is bounded by the number of bins.
    bin_expr = f"floor(ln(perplexity) * {BINS_PER_NAT}) + 1"
    quantile_bin = expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {bin_expr})"
    )
    thresholds = scores.groupBy("lang").agg(
        exp(quantile_bin / BINS_PER_NAT).alias("threshold")
    )
    thresholds = broadcast_if_small(materialize(thresholds, "thresholds"))
    joined = join_null_safe(scores.drop("threshold"), thresholds, ["lang"], "left")
    return joined.withColumn("kept", expr("coalesce(perplexity <= threshold, false)"))


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 1


def _score_texts(
    texts: DataFrame, model: KneserNeyModel, num_replicas: int
) -> DataFrame:
    member_type = texts.selectExpr("struct(doc_id, lang, 0L AS n_words)").dtypes[0][1]
    base_schema = f"shard int, block long, members array<{member_type}>"
    # Sort so that a retried task produces the same blocks regardless of input order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "lang", xxhash64("text"))
    requests = sorted_texts.mapInArrow(
        partial(_requests, model.shards),
        f"{base_schema}, n_rows int, keys binary, counts binary, rows binary",
    )
    replicated_terms = model.terms.withColumn(
        "lane", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    salted_requests = requests.withColumn(
        "lane", pmod(F.hash("block"), lit(num_replicas))
    )
    copartitioned = salted_requests.unionByName(
        replicated_terms, allowMissingColumns=True
    ).repartitionById(
        model.shards * num_replicas, col("shard") * num_replicas + col("lane")
    )
    partial_sums = copartitioned.sortWithinPartitions("shard", "block").mapInArrow(
        _merge_join_terms, f"{base_schema}, rows binary, sums binary"
    )
    unseen_prob = model.unseen
    scores = partial_sums.groupBy("block").applyInArrow(
        lambda block: _compute_perplexities(unseen_prob, block),
        f"member {member_type}, perplexity double",
    )
    return materialize(scores.select("member.*", "perplexity"), "perplexities")


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into blocks of up to about ``BLOCK_BYTES`` (so under a million rows)."""
    for batch in batches:
        byte_offsets = prefix_sums(get_byte_sizes(batch["text"]) + 16)
        split_points = np.linspace(
            0, byte_offsets[-1], math.ceil(byte_offsets[-1] / BLOCK_BYTES) + 1
        )
        for start, stop in pairwise(np.unique(byte_offsets.searchsorted(split_points))):
            yield batch[start:stop]


def _build_token_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes and the word count of each text.

    A boundary token follows every text that has words. Since the sequence ends with one, rolling
    it by one position gives each token's predecessor.
    """
    hashes, word_counts = [], []
    for text_slice in iter_text_slices(texts):
        words = TokenizedTexts.spaced(text_slice)
        hashes.append(
            np.insert(words.hashes, words.bounds[1:][words.counts > 0], BOUNDARY_TOKEN)
        )
        word_counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(word_counts)


def _count_pairs(batch: pa.RecordBatch) -> Iterator[PairCounts]:
    for block in _split_batches([batch]):
        words, second = np.unique(
            _build_token_sequence(block["text"])[0], return_inverse=True
        )
        if len(words):
            yield PairCounts(words, np.roll(second, 1), second, np.ones_like(second))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _pack_statistics(statistics: np.ndarray, **fields: object) -> pa.RecordBatch:
    row = {**fields, "statistics": pack(statistics.astype(np.int64).ravel())}
    return pa.RecordBatch.from_pylist([row], _STATISTICS_SCHEMA)


def _unpack_statistics(rows: list[dict]) -> np.ndarray:
    return np.hstack(
        [unpack(row["statistics"]).reshape(_PREDECESSORS + 1, -1) for row in rows]
    )


def _compute_partial_word_statistics(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial word statistics from each bigram shard, keyed by the words' target shard."""
    for row in _iter_rows(batches):
        words, first, second, counts = unpack_counts(row)
        successor_inputs = [
            (first[np.minimum(counts, 5) == count], None) for count in range(1, 6)
        ]
        bincount_inputs = [(first, counts), *successor_inputs, (second, None)]
        statistics = np.array(
            [
                np.bincount(indices, weights, len(words))
                for indices, weights in bincount_inputs
            ]
        )
        shard_offsets = get_shard_offsets(words, shards)
        for shard in np.flatnonzero(np.diff(shard_offsets)).tolist():
            span = slice(*shard_offsets[shard : shard + 2])
            yield _pack_statistics(
                statistics[:, span],
                shard=shard,
                sender=row["shard"],
                words=pack_sorted(words[span]),
            )


def _aggregate_word_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's word totals and counts of counts, then the totals for each sender's words."""
    if not (rows := list(_iter_rows(batches))):
        return
    shard = rows[0]["shard"]
    words_by_sender = [unpack_sorted(row["words"]) for row in rows]
    words, word_indices = np.unique(
        np.concatenate(words_by_sender), return_inverse=True
    )
    totals = np.array(
        [np.bincount(word_indices, partials) for partials in _unpack_statistics(rows)],
        np.int64,
    )
    predecessor_histogram = np.bincount(
        np.minimum(totals[_PREDECESSORS], 5), minlength=6
    )[1:]
    counts_of_counts = np.append(totals[_FOLLOWERS].sum(axis=1), predecessor_histogram)
    yield _pack_statistics(
        totals, shard=shard, words=pack_sorted(words), census=counts_of_counts
    )
    for row, indices in zip(
        rows, np.split(word_indices, np.cumsum([*map(len, words_by_sender)]))
    ):
        yield _pack_statistics(totals[:, indices], shard=row["sender"], sender=shard)


def _estimate_smoothing(totals: DataFrame) -> Smoothing:
    """Estimate smoothing parameters from the bigram and unigram counts of counts (1-4 and 5+)."""
    counts_of_counts = totals.selectExpr(
        *(f"nvl(sum(census[{i}]), 0)" for i in range(10))
    ).first()
    pair_histogram, word_histogram = np.reshape(tuple(counts_of_counts), (2, 5))
    discounts = _estimate_discounts(word_histogram[:4])
    discounted_mass = (
        discounts[[1, 2, 3, 3, 3]] @ word_histogram / pair_histogram.sum()
        if pair_histogram.any()
        else 1
    )
    unseen_prob = discounted_mass / max(VOCABULARY_SIZE, word_histogram.sum() + 1)
    return Smoothing(
        _estimate_discounts(pair_histogram[:4]),
        discounts,
        int(pair_histogram.sum()),
        float(unseen_prob),
    )


def _compute_terms(
    smoothing: Smoothing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the log-probability terms for one shard's unigrams and bigrams, sorted by key."""
    rows, keyed_terms = list(_iter_rows(batches)), []
    word_total_rows = sorted(
        (row for row in rows if row["sender"] is not None), key=itemgetter("sender")
    )
    for row in rows:
        if row["census"]:
            values = _unpack_statistics([row])
            prob_ratio = (
                smoothing.backoff(values)
                * smoothing.continuation(values)
                / smoothing.unseen
            )
            keyed_terms.append((unpack_sorted(row["words"]), np.log(prob_ratio)))
        elif row["pairs"]:
            pairs = unpack_counts(row)
            word_stats = _unpack_statistics(word_total_rows)
            _, first, second, counts = pairs
            values = (
                counts - smoothing.pair_discounts[np.minimum(counts, 3)]
            ) / word_stats[_USES][first]
            backoff_probs = (
                smoothing.backoff(word_stats)[first]
                * smoothing.continuation(word_stats)[second]
            )
            keyed_terms.append((pairs.keys, np.log1p(values / backoff_probs)))
    if keyed_terms:
        keys, terms = map(np.concatenate, zip(*keyed_terms))
        order = np.argsort(keys)
        yield pa.record_batch(
            {
                "shard": pa.array([rows[0]["shard"]], pa.int32()),
                "keys": [pack_sorted(keys[order])],
                "terms": [terms[order].astype(np.float32).tobytes()],
            }
        )


def _estimate_discounts(counts_of_counts: Iterable[float]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    n = np.array(counts_of_counts, np.float64)
    counts = np.arange(1, 4)
    if n.all():
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.append(0, counts / 2)


def _requests(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a lookup request per block and shard: distinct n-gram keys, counts and row indices.

    One request per block also carries the document metadata in ``members``, which avoids joining
    back to the texts.
    """
    partition_id = TaskContext.get().partitionId()
    for block_index, block in enumerate(_split_batches(batches)):
        tokens, word_counts = _build_token_sequence(block["text"])
        ngram_hashes = np.append(tokens, hash_pairs(np.roll(tokens, 1), tokens))
        keys, key_indices, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        row_indices = np.tile(
            np.repeat(np.arange(len(block)), word_counts + (word_counts > 0)), 2
        )
        # Sort row indices within each key so that frequent keys delta-encode compactly.
        sorted_rows = np.sort(key_indices << 32 | row_indices) & 0xFFFFFFFF
        key_offsets, shard_offsets = prefix_sums(counts), get_shard_offsets(
            keys, shards
        )
        metadata_shard = (partition_id + block_index) % shards
        target_shards = np.union1d(
            np.flatnonzero(np.diff(shard_offsets)), metadata_shard
        )
        spans = list(
            zip(shard_offsets[target_shards], shard_offsets[target_shards + 1])
        )
        members = block.select(["doc_id", "lang"]).append_column(
            "n_words", pa.array(word_counts)
        )
        member_offsets = prefix_sums(
            np.where(target_shards == metadata_shard, len(block), 0)
        )
        deltas = (
            np.diff(sorted_rows[key_offsets[a] : key_offsets[b]], prepend=0)
            % len(block)
            for a, b in spans
        )
        yield pa.record_batch(
            {
                "shard": target_shards.astype(np.int32),
                "block": np.full(len(target_shards), partition_id << 32 | block_index),
                "members": pa.ListArray.from_arrays(
                    member_offsets, members.to_struct_array()
                ),
                "n_rows": np.full(len(target_shards), len(block), np.int32),
                "keys": [pack_sorted(keys[a:b]) for a, b in spans],
                "counts": [pack(counts[a:b]) for a, b in spans],
                "rows": [*map(pack, deltas)],
            }
        )


def _merge_join_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge-join lookup requests with model terms and yield partial sums per document.

    Each shard's terms have a null block, so they sort before its requests. Keys are disjoint across
    shards, so terms left over from an earlier shard cannot match in a later one.
    """
    model_keys = np.zeros(1, np.uint64)
    terms = np.zeros(1, np.float32)
    for batch in batches:
        for i, packed_keys in enumerate(batch["keys"]):
            keys = unpack_sorted(packed_keys.as_py())
            if not batch["block"][i].is_valid:
                model_keys = keys
                terms = np.frombuffer(batch["terms"][i].as_py(), np.float32)
                continue
            positions = np.minimum(model_keys.searchsorted(keys), len(model_keys) - 1)
            matched_terms = np.where(model_keys[positions] == keys, terms[positions], 0)
            row_indices = (
                np.cumsum(unpack(batch["rows"][i].as_py())) % batch["n_rows"][i].as_py()
            )
            sums = np.bincount(
                row_indices,
                np.repeat(matched_terms, unpack(batch["counts"][i].as_py())),
            )
            nonzero_rows = np.flatnonzero(sums)
            response = batch[i : i + 1].select(["shard", "block", "members"])
            response = response.append_column(
                "rows", pa.array([pack(np.diff(nonzero_rows, prepend=0))])
            )
            yield response.append_column(
                "sums", pa.array([sums[nonzero_rows].astype(np.float32).tobytes()])
            )


def _compute_perplexities(unseen_prob: float, partial_sums: pa.Table) -> pa.Table:
    members = pc.list_flatten(partial_sums["members"])
    log_sums = np.zeros(len(members))
    for row in (
        partial_sums.select(["shard", "rows", "sums"]).sort_by("shard").to_pylist()
    ):
        log_sums[np.cumsum(unpack(row["rows"]))] += np.frombuffer(
            row["sums"], np.float32
        )
    word_counts = np.asarray(pc.struct_field(members, "n_words"))
    perplexities = pa.array(
        np.exp(-log_sums / (word_counts + 1)) / unseen_prob, mask=word_counts == 0
    )
    return pa.table({"member": members, "perplexity": perplexities})
