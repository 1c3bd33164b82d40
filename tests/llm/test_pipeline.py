"""Tests for the corpus pipeline on synthetic cases and for the queries on sample data."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerloom.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, prose

SCHEMA = "doc_id long, text string, lang string, source string, score string"
BENCHMARK_ITEM = prose("item", 30)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write 60 clean documents plus row, text and near duplicates, a leak and two junk texts."""
    metadata = enumerate(zip(["aa", "bb"] * 30, [None, "web", "web"] * 20))
    rows = [
        (n, prose(n, 400, lang), lang, source, "x") for n, (lang, source) in metadata
    ]
    bad_texts = [
        rows[1][1],
        rows[2][1].upper() + " ",
        f"{prose(99)} {BENCHMARK_ITEM}",
        None,
        "1 2 3",
    ]
    rows += [
        rows[0],
        *((100 + n, text, None, "web", None) for n, text in enumerate(bad_texts)),
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def collect_with_inputs(spark, data_dir, result_df):
    input_dfs = [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    assert result_df.count() == input_dfs[0].count()
    return collect_sorted_by_id(
        result_df.join(input_dfs[0], "doc_id").join(input_dfs[1], "doc_id", "left")
    )


def test_pipeline_keeps_exactly_the_clean_documents(spark, planted):
    result_df = corpus_pipeline.run(spark, planted)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "score",
        "shard",
        "slot",
    ]
    rows = result_df.collect()
    copy_counts = Counter(row.doc_id for row in rows)
    # The budget is 90 documents: the web source (40 documents) has weight 5, the null source (20) 2.
    assert set(copy_counts) == set(range(60)) and set(copy_counts.values()) == {1, 2}
    assert sum(row.source == "web" for row in rows) == pytest.approx(90 * 5 / 7, abs=1)
    assert len({(row.shard, row.slot) for row in rows}) == 90


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, planted, stage):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * 2]
    edge_case_df = spark.createDataFrame(
        [*rows, (1, prose(1, 50_000), "aa", "web", "x")], SCHEMA
    )
    result_df = stage(spark, edge_case_df, planted)
    assert result_df.dtypes[:5] == edge_case_df.dtypes
    assert {row.score for row in result_df.filter("doc_id = 1").collect()} == {"x"}
    assert stage(spark, edge_case_df.filter(lit(False)), planted).count() == 0


def test_language_accuracy_on_held_out_samples(spark, sample):
    rows = collect_with_inputs(
        spark, sample, queries.language_predictions(spark, sample)
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.97


def test_toxicity_f1_on_held_out_samples(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_with_inputs(
        spark, data_dir, queries.toxicity_scores(spark, data_dir)
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )


def test_quality_filters_keep_high_quality_samples(spark, sample):
    for query in (queries.repetition_report, queries.perplexity_verdicts):
        rows = collect_with_inputs(spark, sample, query(spark, sample))
        confusion = Counter((row.quality, row.kept) for row in rows)
        assert (
            confusion[1, True] > 15 * confusion[1, False]
            and 2 * confusion[0, False] > confusion[0, True]
        )


def test_shard_assignment_sizes_and_checksums(spark, sample):
    for row in collect_with_inputs(
        spark, sample, queries.shard_assignment(spark, sample)
    ):
        content = row.text.encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)


def test_samples_containing_benchmark_items_are_flagged_as_leaks(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet").collect()
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    expected = {
        (d[0], i[0]) for d in docs for i in items if i.text.upper() in d.text.upper()
    }
    assert (
        expected
        == {row[:2] for row in queries.benchmark_leaks(spark, sample).collect()}
        != set()
    )


def test_exact_duplicates_share_a_component(spark, sample):
    rows = collect_with_inputs(
        spark, sample, queries.near_duplicate_groups(spark, sample)
    )
    assert len({(row.text, row.component_id) for row in rows}) == len(
        {row.text for row in rows}
    )
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)


def test_source_mix_fills_budget(spark, sample):
    rows = queries.source_mix(spark, sample).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(r.size for r in rows), 0.01
    )


def test_page_extraction_strips_markup_and_footer(spark, sample):
    for row in queries.page_texts(spark, sample).collect():
        assert (
            row.n_chars == len(row.text) > 0
            and "<" not in row.text
            and "©" not in row.text
        )
