"""Tests for the toxicity model trained on document-level labels. All insults are invented."""

from __future__ import annotations

import pytest

from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose

INSULTS = ["blorg", "snerk", "grottle"]
LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> str:
    """Generate a sample text. Every fourth text contains one insult mid-sentence."""
    words = prose(number, 60).split()
    if number % 4 == 0:
        words[5 + number % 50 // 10 * 10] = INSULTS[number % 3]
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(number, int(number % 4 == 0)) for number in range(400)]
    labels += [(None, 1), (400, None), (401, 1), (999, 1), (0, 0)]
    corpus_df = documents(spark, [*map(example, range(401)), None])
    return train_toxicity(
        corpus_df.union(corpus_df.limit(5)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    texts = [example(number) for number in range(1_000, 1_200)]
    rows = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [row.predicted for row in rows] == [int(row.doc_id % 4 == 0) for row in rows]
    for row in rows:
        sentences = [sentence.strip() for sentence in row.text.split(".")]
        toxic_sentences = [
            sentence for sentence in sentences if set(sentence.split()) & set(INSULTS)
        ]
        assert [
            row.text[span.start : span.end] for span in row.offending
        ] == toxic_sentences


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = ["ka blorg lo", "mi tu", "snerk", "ka blorg lo. mi tu\nsnerk!"]
    *scores, doc_score = (
        row.score
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    )
    assert 1 - doc_score == pytest.approx(
        (1 - scores[0]) * (1 - scores[1]) * (1 - scores[2])
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    text = f"Straße {prose(1, 100_000)} You BLORG, you snerk!"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert (
        text[row.offending[-1].start : row.offending[-1].end] == "You BLORG, you snerk"
    )


def test_long_clean_text_is_not_toxic(spark, model):
    row = score_toxicity(documents(spark, [prose(2, 200_000, "bb")]), model).first()
    assert (row.score, row.predicted, row.offending) == (0.0, 0, [])


def test_learns_rare_insult_that_cooccurs_with_common_insult(spark):
    def make_text(number: int) -> str:
        return (
            prose(number, 40)
            + " blorg." * (number % 4 == 0)
            + " zarfle." * (number % 20 == 0)
        )

    corpus_df = documents(spark, map(make_text, range(200)))
    labels_df = corpus_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    rare_only_df = documents(spark, [f"{prose(500)} zarfle."])
    assert (
        score_toxicity(rare_only_df, train_toxicity(corpus_df, labels_df))
        .first()
        .predicted
        == 1
    )
    assert (
        score_toxicity(rare_only_df, train_toxicity(corpus_df, labels_df, dropout=0))
        .first()
        .predicted
        == 0
    )


def test_training_is_robust_to_duplicates_of_long_toxic_text(spark):
    words = f"{prose('long', 3_000, 'bb')} {prose('long', 300)} blorg.".split()
    near_duplicates = [
        " ".join([*words[:i], "ka", *words[i + 1 :]]) for i in range(0, 3_000, 30)
    ]
    corpus_df = documents(
        spark, [*map(example, range(400)), *[" ".join(words)] * 100, *near_duplicates]
    )
    labels_df = corpus_df.selectExpr(
        "doc_id", "int(doc_id % 4 = 0 OR doc_id >= 400) AS toxic"
    )
    texts = [
        *map(example, range(1_000, 1_200)),
        *(prose(seed, 60, "bb") for seed in range(50)),
    ]
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, texts), train_toxicity(corpus_df, labels_df))
    )
    assert [row.doc_id for row in rows if row.predicted] == [*range(0, 200, 4)]


def test_learns_over_a_thousand_distinct_insults(spark):
    insults = [f"q{number:04}" for number in range(1_200)]
    toxic_texts = [
        f"{insult}{punctuation}" for insult in insults for punctuation in ".!?"
    ]
    corpus_df = documents(spark, [*toxic_texts, *map(prose, range(4_000))])
    labels_df = corpus_df.selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"
    )
    scored_df = score_toxicity(
        documents(spark, insults), train_toxicity(corpus_df, labels_df)
    )
    assert scored_df.filter("predicted = 1").count() == len(insults)


def test_model_is_unchanged_by_exact_duplicates_or_distributed_aggregation(
    spark, monkeypatch
):
    def fit_weights(num_copies: int):
        corpus_df = documents(spark, [*map(example, range(100))] * num_copies)
        labels_df = corpus_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
        model = train_toxicity(corpus_df, labels_df, steps=6)
        return {"bias": model.bias, **dict(zip(model.features.tolist(), model.weights))}

    monkeypatch.setattr("ledgerloom.llm.toxicity.BLOCK_BYTES", 15_000)
    expected = fit_weights(1)
    assert fit_weights(3) == expected
    monkeypatch.setattr("ledgerloom.llm.toxicity.LOCAL_BYTES", 0)
    assert fit_weights(1) == pytest.approx(expected)


def test_handles_edge_cases_and_empty_input(spark, model):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS * 2]
    edge_case_df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    scored_rows = score_toxicity(edge_case_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.3 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not row.text} == {0.0}
    assert score_toxicity(edge_case_df.limit(0), model).count() == 0


def test_model_trained_without_labels_predicts_non_toxic(spark):
    corpus_df = documents(spark, [example(0), prose(1, 50_000)])
    untrained_model = train_toxicity(
        corpus_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert [
        row.predicted for row in score_toxicity(corpus_df, untrained_model).collect()
    ] == [0, 0]
