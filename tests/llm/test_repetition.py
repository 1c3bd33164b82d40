"""Tests for repetition metrics against a brute-force n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.repetition import NGRAM_LIMITS, measure_repetition
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    expected = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": sum(map(len, duplicate_lines)) / max(sum(map(len, lines)), 1),
    }
    for n in NGRAM_LIMITS:
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        dup_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        dup_chars = sum(len(words[i]) for i in dup_positions)
        expected[f"dup_{n}gram_words"] = len(dup_positions)
        expected[f"dup_{n}gram_share"] = dup_chars / max(expected["word_chars"], 1)
    return expected


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é\t", "bb\n", "\n", " \r\n", "😀 "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        prose(2, 100_000) + " " + prose(2, 30),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(measure_repetition(documents(spark, texts))),
        strict=True,
    ):
        expected = brute_force_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_clean_text_passes_and_repetitive_text_fails(spark):
    repeated_lines = "\n".join([prose(3, 20), *["x" * 80] * 2])
    texts = [
        prose(1, 300),
        None,
        prose(2, 40) + " " + prose(2, 40),
        "spam " * 50,
        repeated_lines,
    ]
    within_limits = [
        row.within_limits
        for row in collect_sorted_by_id(measure_repetition(documents(spark, texts)))
    ]
    assert within_limits == [True, True, False, False, False]


def test_repetition_limit_is_inclusive(spark):
    [row] = measure_repetition(
        documents(spark, ["a b a b c d e f"]), {2: 0.5}
    ).collect()
    assert (row.dup_2gram_share, row.within_limits) == (0.5, True)


def test_handles_edge_cases_and_empty_input(spark):
    schema = "doc_id long, text string, n_words string, `a.b` int"
    df = spark.createDataFrame([(None, "a b", "old", 1)] * 2, schema)
    metrics_df = measure_repetition(df).select("doc_id", "n_words", "`a.b`")
    assert metrics_df.collect() == [(None, 2, 1)] * 2
    assert measure_repetition(df.limit(0)).count() == 0


def test_filtering_on_result_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        measure_repetition(documents(spark, ["a"])).filter(col("within_limits"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
