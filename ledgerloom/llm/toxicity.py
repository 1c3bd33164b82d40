"""Toxicity detection with multiple-instance learning: sentence scores from document-level labels.

A sentence is toxic with probability ``sigmoid(bias + weights of its words and their stems)``.
Sentences are combined with noisy-OR: a document is toxic if any of its sentences is. Maximizing the
likelihood of the document labels assigns weight to the words in the sentences that explain them.

A single insult is enough to explain a label, so rarer insults in the same document would not be
learned. Each training step therefore applies sentence dropout to the toxic documents. The bias
accounts for labels that no feature explains. Its contribution is subtracted when scoring, so that
length alone cannot make a text toxic.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from statistics import median_low
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ledgerloom.llm.batches import iter_text_slices, with_text_results
from ledgerloom.llm.words import HashLookup, TokenizedTexts, prefix_sums, splitmix64
from ledgerloom.scratch import temporary_table

STEM_CHARS = 5
SENTENCE_TERMINATORS = ".!?\n…。！？"

# Target bytes of training text per block, and the largest sample collected to the driver. Larger
# samples stay on the executors and run one Spark job per step: slower, but the model is the same.
BLOCK_BYTES = 4 << 20
LOCAL_BYTES = 96 << 20

# Fraction of its contribution that a dropped sentence retains. At zero, dropping a document's only
# insult would attribute the toxic label to its harmless words.
_HIDDEN_SHARE = 0.1

# Number of word trigram hashes in the bottom-k sketch used to count near-duplicates.
_SKETCH_SIZE = 31

_INITIAL_BIAS = -6.0
_SENTENCES_SCHEMA = "array<struct<start: long, end: long, score: double>>"

# Maps the parameters (weights followed by the bias) and the step number to the loss gradient.
_GradientFunction = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected words and stems, their weights, and the sentence bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    penalty: float = 0.2,
    steps: int = 400,
    dropout: float = 0.3,
) -> ToxicityModel:
    """Fit the model to ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Training samples the ``max_documents`` labelled ids with the smallest hashes and runs ``steps``
    gradient steps, with an L1 ``penalty`` selecting among all words and stems in the sample. Each
    step deterministically drops a ``dropout`` fraction of the sentences in toxic documents.

    Null ids and labels are ignored. Duplicate ids and texts count once, as toxic if any label is,
    and near-duplicates share the weight of one example. Without toxic examples, the model scores
    every text as non-toxic.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = documents.select("doc_id", F.col("text").cast("string")).filter(
        "text IS NOT NULL"
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with temporary_table(
        deduplicated.withColumn("key", xxhash64("text")), "sample"
    ) as sample:
        features, word_indices, stem_indices = _collect_toxic_features(sample)
        if not len(features):
            return ToxicityModel(features, np.zeros(0), _INITIAL_BIAS)
        with _prepare_gradient_function(sample, features, dropout) as gradient_fn:
            weights, bias = _fit(
                gradient_fn, len(features), word_indices, stem_indices, penalty, steps
            )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending``, computed only from each row's full ``text``.

    ``predicted`` is 1 if the noisy-OR ``score`` is at least ``threshold``, else 0. For a flagged
    document, ``offending`` lists the sentences that reach the threshold or, if none does, the
    highest-scoring one (the first on ties). Each entry has zero-based ``start`` and ``end`` code
    point offsets and a ``score``.

    Null and empty texts score 0, as do texts of any length with no model features. Duplicate rows
    are each scored, and no shuffle is needed. Input columns are preserved, except that those with
    the same name as an output column are overwritten.
    """
    return with_text_results(
        documents,
        "text",
        f"score double, predicted int, offending {_SENTENCES_SCHEMA}",
        lambda: partial(_score_batch, model, HashLookup(model.features), threshold),
    )


class _Sentences:
    """A batch of texts split into sentences; text ``t`` has those in ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: Sequence[str]):
        self.words = words = TokenizedTexts.folded(texts)
        terminators = np.flatnonzero(
            np.isin(words.codes, [*map(ord, SENTENCE_TERMINATORS)], kind="sort")
        )
        self.first_word = np.unique(
            np.append(0, words.starts.searchsorted(terminators))
        )
        self.bounds = self.first_word.searchsorted(words.bounds)

    def find(
        self, lookup: HashLookup, one_per_word: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of every match in ``lookup``, in text order."""
        positions, feature_indices = lookup.find(_hash_features(self.words).ravel())
        if one_per_word:
            is_first = np.diff(positions // 2, prepend=-1) > 0
            positions = positions[is_first]
            feature_indices = feature_indices[is_first]
        return (
            self.first_word.searchsorted(positions // 2, side="right") - 1,
            feature_indices,
        )


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return two hashes per word: one for the full word and one for its stem."""
    stem_hashes = words.hashes_up_to(np.minimum(words.ends, words.starts + STEM_CHARS))
    return np.column_stack([words.hashes, ~stem_hashes])


def _extract_distinct_features(texts: list[str]) -> dict[str, list]:
    words = TokenizedTexts.folded(texts)
    pairs_by_text = np.split(_hash_features(words).view(np.int64), words.bounds[1:-1])
    distinct = [
        pairs[np.unique(pairs[:, 0], return_index=True)[1]] for pairs in pairs_by_text
    ]
    return {
        "word": [pairs[:, 0] for pairs in distinct],
        "stem": [pairs[:, 1] for pairs in distinct],
    }


def _collect_toxic_features(
    sample: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all features of the toxic texts, plus the feature indices of each word and its stem.

    Any other feature would stay at weight 0, because its gradient is always positive.
    """
    schema = "word array<long>, stem array<long>"
    featurized = with_text_results(
        sample.filter("toxic"), "text", schema, lambda: _extract_distinct_features
    )
    pairs = featurized.select(inline(arrays_zip("word", "stem"))).distinct().toArrow()
    hashes = np.concatenate(
        [np.asarray(col, np.int64) for col in pairs.sort_by("word").columns]
    )
    features, indices = np.unique(hashes.view(np.uint64), return_inverse=True)
    return features, *np.split(indices, 2)


def _compute_sketches(texts: list[str]) -> dict[str, list]:
    words = TokenizedTexts.folded(texts)
    hashes = words.hashes
    trigrams = splitmix64(
        splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    ).view(np.int64)
    per_text = (
        trigrams[start : max(start, stop - 2)] for start, stop in pairwise(words.bounds)
    )
    return {
        "sketch": [
            np.unique(text_trigrams)[:_SKETCH_SIZE] for text_trigrams in per_text
        ]
    }


def _count_near_duplicates(sample: DataFrame) -> dict[int, int]:
    """Map each text's ``key`` to the median document frequency of its sketch within its label."""
    sketches = with_text_results(
        sample, "text", "sketch array<long>", lambda: _compute_sketches
    )
    rows = sketches.select("key", "toxic", "sketch").collect()
    doc_freqs = {False: Counter(), True: Counter()}
    for _, toxic, sketch in rows:
        doc_freqs[toxic].update(sketch)
    return {
        key: median_low([*map(doc_freqs[toxic].get, hashes)] or [1])
        for key, toxic, hashes in rows
    }


class _TrainingBlock(NamedTuple):
    """A block of training texts with their labels, near-duplicate counts and sparse features.

    ``plain`` counts each text's sentences that have no features. Each remaining sentence ``s``
    belongs to text ``document[s]`` and has the features ``used[feature[bounds[s]:bounds[s + 1]]]``.
    A stem is listed only when the full word is not a feature.
    """

    number: int
    toxic: np.ndarray
    copies: np.ndarray
    plain: np.ndarray
    document: np.ndarray
    bounds: np.ndarray
    used: np.ndarray
    feature: np.ndarray


def _build_training_blocks(
    features: np.ndarray,
    near_copies: Mapping[int, int],
    number: int,
    rows: Iterable[Row],
) -> Iterator[_TrainingBlock]:
    """Yield one block for a non-empty partition. The result does not depend on row order."""
    if not (rows := sorted(rows)):
        return
    lookup, chunks = HashLookup(features), []
    for texts in iter_text_slices(pa.array([row.text for row in rows])):
        sentences = _Sentences(texts)
        sentence_indices, feature_indices = sentences.find(lookup, one_per_word=True)
        lengths = np.bincount(sentence_indices, minlength=sentences.bounds[-1])
        chunks.append((np.diff(sentences.bounds), lengths, feature_indices))
    sentence_counts, lengths, feature_indices = map(np.concatenate, zip(*chunks))
    doc_indices = np.repeat(np.arange(len(rows)), sentence_counts)[lengths > 0]
    featureless_counts = sentence_counts - np.bincount(doc_indices, minlength=len(rows))
    toxic, duplicate_counts = map(
        np.array, zip(*((row.toxic, near_copies[row.key]) for row in rows))
    )
    index_arrays = (
        doc_indices,
        prefix_sums(lengths[lengths > 0]),
        *np.unique(feature_indices, return_inverse=True),
    )
    downcast_arrays = (
        arr.astype(np.min_scalar_type(arr.max(initial=0))) for arr in index_arrays
    )
    yield _TrainingBlock(
        number, toxic, duplicate_counts, featureless_counts, *downcast_arrays
    )


@contextmanager
def _prepare_gradient_function(
    sample: DataFrame, features: np.ndarray, dropout: float
) -> Iterator[_GradientFunction]:
    """Yield a full-batch gradient function: local up to ``LOCAL_BYTES``, distributed above it."""
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0]
    num_blocks = total_bytes // BLOCK_BYTES + 1
    partitioned = sample.repartitionById(
        num_blocks, pmod(F.hash("text"), lit(num_blocks))
    )
    blocks = partitioned.rdd.mapPartitionsWithIndex(
        partial(_build_training_blocks, features, _count_near_duplicates(sample))
    )

    def compute_distributed_gradient(parameters: np.ndarray, step: int) -> np.ndarray:
        broadcast_params = blocks.context.broadcast(parameters)
        try:
            gradients = blocks.map(
                lambda block: _sum_gradients(
                    map, [block], dropout, broadcast_params.value, step
                )
            )
            return gradients.treeReduce(np.add)
        finally:
            broadcast_params.destroy()

    if total_bytes <= LOCAL_BYTES:
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            yield partial(_sum_gradients, pool.map, blocks.collect(), dropout)
        return
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield compute_distributed_gradient
    finally:
        blocks.unpersist()


def _sum_gradients(
    each: Callable,
    blocks: list[_TrainingBlock],
    dropout: float,
    parameters: np.ndarray,
    step: int,
) -> np.ndarray:
    gradient = np.zeros(len(parameters))
    block_gradients = each(
        partial(_compute_block_gradient, dropout, parameters, step), blocks
    )
    for block, (weight_grad, bias_grad) in zip(blocks, block_gradients):
        gradient[block.used] += weight_grad
        gradient[-1] += bias_grad
    return gradient


def _compute_block_gradient(
    dropout: float, parameters: np.ndarray, step: int, block: _TrainingBlock
) -> tuple[np.ndarray, float]:
    """Return the gradient of a block's noisy-OR loss with respect to its weights and the bias.

    A document is non-toxic with probability ``exp(-doc_hazards)``, where ``doc_hazards`` sums
    ``softplus(logit)`` over its sentences. The logit of a sentence with no features is the bias.
    """
    (
        block_id,
        toxic,
        duplicate_counts,
        featureless_counts,
        doc_indices,
        bounds,
        used_features,
        feature_indices,
    ) = block
    weights = parameters[used_features]
    bias = parameters[-1]
    feature_indices = feature_indices.astype(np.intp)
    draws = np.random.default_rng([block_id, step]).random(len(doc_indices))
    keep_mask = ~toxic[doc_indices] | (draws >= dropout)
    hazards = _softplus(
        bias + np.add.reduceat(weights.take(feature_indices), bounds[:-1])
    )
    doc_hazards = np.bincount(
        doc_indices, np.where(keep_mask, 1, _HIDDEN_SHARE) * hazards, len(toxic)
    )
    doc_hazards = doc_hazards + featureless_counts * _softplus(bias)
    hazard_grad = (
        np.where(toxic, -1 / np.expm1(np.clip(doc_hazards, 1e-12, 50)), 1.0)
        / duplicate_counts
    )
    logit_grad = keep_mask * hazard_grad[doc_indices] * -np.expm1(-hazards)
    weight_grad = np.bincount(
        feature_indices, np.repeat(logit_grad, np.diff(bounds)), len(used_features)
    )
    return weight_grad, logit_grad.sum() + (
        hazard_grad * featureless_counts
    ).sum() * _sigmoid(bias)


def _fit(
    gradient_fn: _GradientFunction,
    features: int,
    word_indices: np.ndarray,
    stem_indices: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the bias using projected Adam."""
    parameters = np.append(np.zeros(features), _INITIAL_BIAS)
    mean, variance = np.zeros((2, features + 1))
    for step in range(1, steps + 1):
        # A word's entry in a block also represents its stem, which halves the block size.
        combined_params = parameters.copy()
        combined_params[word_indices] += parameters[stem_indices]
        gradient = gradient_fn(combined_params, step)
        gradient = (
            gradient
            + np.bincount(stem_indices, gradient[word_indices], features + 1)
            + penalty
        )
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        update = mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        parameters -= 0.3 * (1 - step / steps) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _score_batch(
    model: ToxicityModel, lookup: HashLookup, threshold: float, texts: list[str]
) -> dict[str, Sequence]:
    sentences = _Sentences(texts)
    bounds = sentences.bounds
    first_word = sentences.first_word
    sentence_indices, feature_indices = sentences.find(lookup)
    logits = model.bias + np.bincount(
        sentence_indices, model.weights[feature_indices], bounds[-1]
    )
    hazards = _softplus(logits) - _softplus(model.bias)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
    scores = 1.0 - np.exp(-np.bincount(text_indices, hazards, len(texts)))
    offending = [[] for _ in texts]
    for text_idx in np.flatnonzero((scores >= threshold) & (scores > 0)):
        probs = 1.0 - np.exp(-hazards[bounds[text_idx] : bounds[text_idx + 1]])
        for sentence_idx in np.union1d(
            np.flatnonzero(probs >= threshold), probs.argmax()
        ):
            start, stop = first_word[bounds[text_idx] + sentence_idx :][:2]
            span = sentences.words.span(start, stop - 1, texts[text_idx])
            offending[text_idx].append((*span, probs[sentence_idx]))
    predicted = (scores >= threshold).astype(np.int32)
    return {"score": scores, "predicted": predicted, "offending": offending}


def _softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-logits))
