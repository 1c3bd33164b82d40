"""Tests for language identification on synthetic languages."""

from __future__ import annotations

import pytest

from ledgerloom.llm.language import (
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    prose,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(prose(seed, 120, lang), lang) for lang in SYLLABLES for seed in range(30)]
    rows += [(prose(0), None), (None, "xx"), ("12 34", "yy"), *[(prose(0), "aa")] * 100]
    return train_dictionaries(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_trains_only_on_labelled_text_with_letters(dictionaries):
    assert list(dictionaries) == sorted(SYLLABLES)


def test_identifies_held_out_texts_regardless_of_case(spark, dictionaries):
    labels = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [prose(100 + seed, 40, lang) for seed, lang in enumerate(labels)]
    texts[::2] = [text.upper() for text in texts[::2]]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, texts), dictionaries)
    )
    assert [row.lang_pred for row in rows] == labels
    assert all(0.5 < row.score <= 1 and not row.rejected for row in rows)


def test_prediction_uses_full_text(spark, dictionaries):
    text = prose(1, 2_000, "aa") + prose(2, 60_000, "bb")
    assert (
        identify_languages(documents(spark, [text]), dictionaries).first().lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    texts = [*EDGE_CASE_TEXTS, "½ Ⅷ _"]
    for text, row in zip(
        texts,
        collect_sorted_by_id(identify_languages(documents(spark, texts), dictionaries)),
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in dictionaries and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"zz": dictionaries["aa"], "mm": dictionaries["aa"]}
    row = identify_languages(
        documents(spark, [prose(50)]), identical_dictionaries
    ).first()
    assert (row.lang_pred, row.margin, row.rejected) == ("mm", 0.0, True)


def test_single_dictionary_is_compared_with_no_dictionary_baseline(spark, dictionaries):
    df = documents(spark, [prose(50), prose(50, language="cc")])
    rows = collect_sorted_by_id(identify_languages(df, {"aa": dictionaries["aa"]}))
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("aa", False),
        ("aa", True),
    ]


def test_dictionaries_are_bounded_and_deterministic(spark):
    df = spark.createDataFrame(
        [(prose(n, 200), f"l{n % 3}") for n in range(90)], LABELLED_SCHEMA
    )
    small_dictionaries = train_dictionaries(df, excerpts=4, excerpt_chars=50)
    assert all(len(content) <= 4 * 51 for content in small_dictionaries.values())
    assert small_dictionaries == train_dictionaries(
        df.repartition(3), excerpts=4, excerpt_chars=50
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(df, excerpts=4, max_languages=2)


def test_handles_edge_case_inputs(spark, dictionaries):
    rows = [(None, prose(70), "mine", True)] * 2 + [(1, None, None, None)]
    df = spark.createDataFrame(
        rows, "doc_id long, text string, score string, rejected boolean"
    )
    assert drop_unidentified(df, dictionaries).collect() == rows[:2]
    assert [
        row.rejected
        for row in collect_sorted_by_id(identify_languages(df, dictionaries))
    ] == [0, 0, 1]
    assert identify_languages(df.limit(0), dictionaries).count() == 0
    untrained = train_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert {row.lang_pred for row in identify_languages(df, untrained).collect()} == {
        "und"
    }
    assert drop_unidentified(df, untrained).collect() == rows[:2]
