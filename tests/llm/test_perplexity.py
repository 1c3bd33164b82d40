"""Tests for sharded Kneser-Ney scoring against an in-memory reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from ledgerloom.llm.perplexity import (
    VOCABULARY_SIZE,
    score_perplexity,
    threshold_by_language,
    train_kneser_ney,
)
from ledgerloom.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

SCHEMA = "doc_id long, lang string, text string"
REFERENCE_TEXTS = [prose(seed, 200) for seed in range(60)]


def extract_bigrams(text: str | None) -> list[tuple[bytes, bytes]]:
    words = (text or "").encode().split()
    return list(pairwise([b"", *words, b""])) if words else []


class ReferenceBigramModel:
    def __init__(self, texts):
        bigrams = Counter(bigram for text in texts for bigram in extract_bigrams(text))
        self.following = defaultdict(Counter)
        for (context, word), count in bigrams.items():
            self.following[context][word] = count
        self.continuations = Counter(word for _, word in bigrams)
        self.pair_discounts, self.word_discounts = map(
            self.discounts, (bigrams, self.continuations)
        )

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        return [
            0,
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]

    @staticmethod
    def interpolate(
        counts: Counter, discounts: list[float], word: bytes, lower_order_prob: float
    ) -> float:
        if not counts:
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discounts[min(counts[word], 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()

    def perplexity(self, text: str | None) -> float | None:
        bigrams = Counter(extract_bigrams(text))
        log_likelihood = 0.0
        uniform_prob = 1 / VOCABULARY_SIZE
        for (context, word), count in bigrams.items():
            unigram_prob = self.interpolate(
                self.continuations, self.word_discounts, word, uniform_prob
            )
            bigram_prob = self.interpolate(
                self.following[context], self.pair_discounts, word, unigram_prob
            )
            log_likelihood += count * math.log(bigram_prob)
        return math.exp(-log_likelihood / bigrams.total()) if bigrams else None


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(documents(spark, [*REFERENCE_TEXTS, None, ""]))


def score_texts(spark, model, texts):
    rows = [(doc_id, "aa", text) for doc_id, text in enumerate(texts)]
    return collect_sorted_by_id(
        score_perplexity(spark.createDataFrame(rows, SCHEMA), model)
    )


def test_perplexity_matches_reference_model(spark, model, configure, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.perplexity.LANE_BYTES", 150_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = [
        *REFERENCE_TEXTS[:3],
        *EDGE_CASE_TEXTS,
        prose(100),
        prose(1, 50, "cc"),
        (prose(7) + " ") * 3_000,
    ]
    expected = [*map(ReferenceBigramModel(REFERENCE_TEXTS).perplexity, texts)]
    for row, value in zip(score_texts(spark, model, texts), expected, strict=True):
        assert row.perplexity == (value and pytest.approx(value, 1e-4))


def test_oov_words_score_as_unseen_despite_hash_prefix_collisions(spark, model):
    # Generate out-of-vocabulary words whose hash prefixes collide with those of training words.
    oov_words = [f"x{i}" for i in range(20_000)]
    vocab_prefixes = set((TokenizedTexts.spaced(REFERENCE_TEXTS).hashes >> 43).tolist())
    collisions = [
        word
        for word, prefix in zip(
            oov_words, TokenizedTexts.spaced(oov_words).hashes >> 43
        )
        if prefix in vocab_prefixes
    ]
    perplexities = [row.perplexity for row in score_texts(spark, model, collisions)]
    assert len(collisions) > 5
    assert perplexities == pytest.approx(
        [ReferenceBigramModel(REFERENCE_TEXTS).perplexity("unseen")] * len(collisions),
        1e-4,
    )


def test_multiple_passes_score_each_text_exactly_once(spark, model, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.perplexity.PASS_BYTES", 3_000)
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(55, 67))]
    expected = [*map(ReferenceBigramModel(REFERENCE_TEXTS).perplexity, texts)]
    for row, value in zip(score_texts(spark, model, texts), expected, strict=True):
        assert row.perplexity == (value and pytest.approx(value, 1e-4))


def test_held_out_text_has_lower_perplexity_than_corrupted_text(spark, model):
    clean = [prose(seed) for seed in range(100, 120)]
    # Deliberately corrupted copies of the synthetic texts.
    corrupted = [text.upper() for text in clean] + [
        text.replace(" ", "## ") for text in clean
    ]
    perplexities = [
        row.perplexity for row in score_texts(spark, model, clean + corrupted)
    ]
    assert max(perplexities[:20]) < min(perplexities[20:])


def test_computes_quantile_threshold_per_language(spark):
    rows = [
        (lang, n * unit, 0)
        for lang, unit in (("low", 1.0), (None, 1e2))
        for n in range(1, 11)
    ]
    rows += [("tied", 7.0, 0)] * 10 + [("tied", None, 0), ("blank", None, 0)]
    scores = spark.createDataFrame(
        rows, "lang string, perplexity double, threshold int"
    )
    results = threshold_by_language(scores, quantile=0.7).collect()
    assert len(results) == len(rows)
    assert Counter(row.lang for row in results if row.kept) == {
        "low": 7,
        None: 7,
        "tied": 10,
    }
    thresholds = {row.lang: row.threshold for row in results}
    assert thresholds.pop("blank") is None
    assert thresholds == pytest.approx({"low": 7, None: 700, "tied": 7}, 1.1e-3)


def test_handles_edge_case_inputs(spark, model):
    df = spark.createDataFrame(
        [(None, None, "ka lo", "x")] * 2, f"{SCHEMA}, shard string"
    )
    first, second = score_perplexity(df, model).collect()
    assert first == second and first.n_words == 2
    assert threshold_by_language(score_perplexity(df.limit(0), model)).count() == 0
    uniform_model = train_kneser_ney(df.limit(0))
    assert score_texts(spark, uniform_model, ["ka lo"])[0].perplexity == pytest.approx(
        VOCABULARY_SIZE, 1e-4
    )
    assert 1 < score_texts(spark, train_kneser_ney(df), ["ka lo"])[0].perplexity < 3
