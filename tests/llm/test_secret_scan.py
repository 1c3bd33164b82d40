"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from ledgerloom.llm.secret_scan import (
    build_candidate_features,
    find_common_words,
    find_candidates,
    scan_secrets,
    train_secret_model,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

SCHEMA = "doc_id long, text string, source string"
FINDINGS_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)
DICTIONARY = ["change", "this", "value", "later", "your", "here"]


def finding(number: int) -> tuple[str, str, str, str, bool]:
    """Build a labeled secret, or a false positive that differs in path, context or value."""
    value = hashlib.sha1(str(number).encode()).hexdigest()[: 32 + number % 9]
    placeholder = "".join(DICTIONARY[(number + offset) % 6] for offset in range(7))
    return [
        ("deploy/prod.env", 'token = "', value, '" end', True),
        ("tests/login.py", 'token = "', value, '" end', False),
        ("deploy/prod.env", "fixed in commit ", value, " today", False),
        ("deploy/prod.env", 'token = "', placeholder, '" end', False),
    ][number % 4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(finding, range(200)), (None, None, "x" * 16, None, False), (None,) * 5]
    return train_secret_model(spark.createDataFrame(rows, FINDINGS_SCHEMA), DICTIONARY)


def test_classifies_held_out_findings_correctly(spark, model):
    findings = [finding(number) for number in range(1_000, 1_080)]
    rows = [
        (n, f"{prose(n)} {''.join(record[1:4])}", record[0])
        for n, record in enumerate(findings)
    ]
    report_df = scan_secrets(spark.createDataFrame(rows, SCHEMA), model)
    predictions = [
        (rows[row.doc_id][1][row.start : row.end], row.is_secret)
        for row in collect_sorted_by_id(report_df)
    ]
    assert predictions == [(record[2], record[4]) for record in findings]
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_candidates_have_exact_offsets_and_context(spark):
    values = [
        "A1b2C3d4E5f6G7h8==",
        "hunter2!x",
        "A1b2C3d4E5f6G7h8==",
        "q" * 500_000,
        "z" * 16,
    ]
    text = (
        "{} 😀\x00 MY_LONG_SERVICE_PASSWORD = '{}' pwd=short {} {} é{}=and_more".format(
            *values
        )
    )
    candidates = collect_sorted_by_id(
        find_candidates(spark.createDataFrame([(1, text, None)], SCHEMA)), "start"
    )
    assert [row.candidate for row in candidates] == values
    assert [text[row.start : row.end] for row in candidates] == values
    assert candidates[1].before.endswith("PASSWORD = '") and candidates[
        1
    ].after.startswith("' pwd=short")


def test_features_match_hand_computed_values(spark):
    finding_df = spark.createDataFrame(
        [("docs/a.md", "sha256: ", "YourValue1a2", "", None)], FINDINGS_SCHEMA
    )
    features = build_candidate_features([*DICTIONARY, "val"])
    values = finding_df.select(
        *(column.alias(name) for name, column in features.items())
    ).first()
    assert (values.length, values.dictionary_coverage) == (12, 9 / 12)
    assert (values.letter_digit_transitions, values.case_transitions) == (
        3 / 12,
        3 / 12,
    )
    assert (
        values.sample_path
        and values.harmless_word_just_before
        and not values.secret_word_near
    )


def test_dictionary_contains_most_frequent_words(spark):
    corpus_df = documents(spark, ["Beta beta alpha, a an", "gamma ALPHA beta", None])
    assert find_common_words(corpus_df, size=2) == ["beta", "alpha"]


def test_handles_edge_cases_and_empty_input(spark, model):
    text = prose(1, 100_000) + " " + "".join(finding(0)[1:4])
    rows = [(None, text, None, 1)] * 2 + [
        (n, edge_text, "", 1) for n, edge_text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_df = spark.createDataFrame(
        [*rows, (99, "7a" * 300_000, None, 1)], f"{SCHEMA}, features int"
    )
    secret, blob = collect_sorted_by_id(scan_secrets(edge_case_df, model))
    assert (secret.doc_id, text[secret.start : secret.end]) == (None, finding(0)[2])
    assert (blob.start, blob.end) == (0, 600_000)
    assert scan_secrets(edge_case_df.limit(0), model).count() == 0


def test_scan_runs_in_session_with_observed_metrics(spark, model):
    df = spark.createDataFrame([(1, "".join(finding(0)[1:4]), None)], SCHEMA)
    df.observe(Observation(), count("*")).collect()
    assert len(scan_secrets(df, model).collect()) == 1


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both secrets and false alarms"):
        train_secret_model(spark.createDataFrame([finding(0)], FINDINGS_SCHEMA), [])
