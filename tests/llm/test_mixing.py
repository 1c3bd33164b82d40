"""Tests for source mixing against hand-computed targets and the definition of fair queuing."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from ledgerloom.llm.mixing import assign_cyclic_weights, mix_sources

SCHEMA = "doc_id long, text string, source string"


def make_weights(spark, *weights):
    return spark.createDataFrame(list(weights), "source string, weight int")


@pytest.fixture(scope="module")
def corpus(spark):
    """Build sources of 300, 3,000 and 3,000 words, with one to five words per document."""
    sources = ["small"] * 100 + ["large"] * 1_000 + [None] * 1_000
    rows = [(n, "word " * (1 + n % 5), source) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def mix(spark, corpus):
    return mix_sources(
        corpus, make_weights(spark, ("small", 5), ("large", 2), (None, 1)), 1.5, 2
    )


def test_redistributes_share_of_exhausted_source(mix):
    report = mix.report().collect()
    sampled_words = Counter()
    for row in report:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    targets = {"small": 600, "large": 5_900, None: 2_950}
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=10)
    assert len(report) == 2_100 and 9_445 <= sampled_words.total() <= 9_450


def test_schedule_follows_weighted_fair_queuing(mix):
    schedule = mix.schedule.orderBy("offset").collect()
    queued_words = Counter()
    targets = {"small": 600, "large": 5_900, None: 2_950}
    assert [e.offset for e in schedule] == [0, *accumulate(e.size for e in schedule)][
        :-1
    ]
    assert [e.finish for e in schedule] == sorted(e.finish for e in schedule)
    for entry in schedule:
        queued_words[entry.source] += entry.size
        assert entry.finish == pytest.approx(
            queued_words[entry.source] / targets[entry.source]
        )
    large_source = [e for e in schedule if e.source == "large"]
    assert len({e.doc_id for e in large_source[:1_000]}) == 1_000
    assert [e.doc_id for e in large_source[:1_000]] != sorted(
        e.doc_id for e in large_source[:1_000]
    )


def test_documents_match_report_regardless_of_partitioning(
    spark, corpus, mix, configure
):
    expected_copies = {
        row.doc_id: row.copies for row in mix.report().filter("copies > 0").collect()
    }
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    weights = make_weights(spark, ("small", 5), ("large", 1), ("large", 1), (None, 1))
    rerun_df = mix_sources(corpus.repartition(3), weights, 1.5, 2).documents()
    assert Counter(row.doc_id for row in rerun_df.collect()) == expected_copies


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "😀", "B", "￿", "", "b"]
    df = spark.createDataFrame([(1, "x", source) for source in sources], SCHEMA)
    weights = dict(assign_cyclic_weights(df, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "￿": 5, "😀": 2, None: 1}


def test_handles_edge_case_inputs(spark):
    duplicates = [(None, "a b", "s", 1, "x")] * 2
    long_doc = (3, "word " * 200_000, "s", None, None)
    excluded = [
        (1, None, "s", 1, "x"),
        (2, " ", "s", 1, "x"),
        (4, "a", "unweighted", 1, "x"),
    ]
    df = spark.createDataFrame(
        [*duplicates, long_doc, *excluded], f"{SCHEMA}, size int, identity string"
    )
    mixed = mix_sources(df, make_weights(spark, ("s", 1), ("unweighted", None)), 5, 2)
    assert Counter(map(tuple, mixed.documents().collect())) == {
        duplicates[0]: 4,
        long_doc: 2,
    }
    assert sorted(row.taken for row in mixed.report().collect()) == [
        0,
        0,
        0,
        4,
        4,
        400_000,
    ]
    empty_mix = mix_sources(df.limit(0), assign_cyclic_weights(df.limit(0), (1,)))
    assert empty_mix.report().count() == empty_mix.documents().count() == 0
