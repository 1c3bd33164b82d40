"""Tests for tokenization, hashing, packing and prefix sums against plain Python references."""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.llm.batches import SLICE_BYTES, iter_text_slices
from ledgerloom.llm.ordering import with_range_bucket, with_prefix_sum
from ledgerloom.llm.packed_counts import pack, unpack
from ledgerloom.llm.words import HashLookup, TokenizedTexts

TEXTS = st.lists(st.text("ab ß\n\tİ.\x00😀", max_size=30), max_size=5)
HASHES = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5), max_size=20)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = TokenizedTexts.spaced(texts)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert tokens.counts.tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokens.hashes.tolist() == [
        TokenizedTexts.spaced([word]).hashes[0] for word in all_words
    ]
    assert len(set(tokens.hashes.tolist())) == len(set(all_words))


@settings(deadline=None)
@given(TEXTS)
def test_spans_index_original_text_before_case_folding(texts):
    tokens = TokenizedTexts.folded(texts)
    for text_index, text in enumerate(texts):
        runs = [
            "".join(run)
            for is_word, run in groupby(text.casefold(), str.isalnum)
            if is_word
        ]
        for word_index, run in enumerate(runs, start=tokens.bounds[text_index]):
            start, end = tokens.span(word_index, word_index, text)
            assert text[start:end].casefold().rstrip("̇") == run


def test_thue_morse_word_hashes_do_not_collide():
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    first_hash, second_hash = TokenizedTexts.spaced(
        [word, word.translate(str.maketrans("ab", "ba"))]
    ).hashes
    assert first_hash != second_hash


@settings(deadline=None)
@given(HASHES, HASHES)
def test_lookup_finds_exactly_the_members(members, hashes):
    sorted_keys = sorted(set(members))
    positions, key_indices = HashLookup(np.array(sorted_keys, np.uint64)).find(
        np.array(hashes, np.uint64)
    )
    expected = [
        (i, sorted_keys.index(value))
        for i, value in enumerate(hashes)
        if value in sorted_keys
    ]
    assert list(zip(positions, key_indices)) == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


def test_slices_preserve_text_boundaries_and_order():
    texts = [
        "a" * (3 * SLICE_BYTES),
        None,
        "b" * (SLICE_BYTES // 2),
        "",
        "c" * SLICE_BYTES,
        "d",
    ]
    slices = list(iter_text_slices(pa.array(texts)))
    assert len(slices) == 3
    assert [text for text_slice in slices for text in text_slice] == [
        text or "" for text in texts
    ]


def test_prefix_sums_are_exact_across_range_buckets(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(i, [None, "hot", "hot", "cold"][i % 4], i % 7) for i in range(300)]
    bucketed_df = with_range_bucket(
        spark.createDataFrame(rows, "id int, kind string, n int"), ["id"]
    )
    assert bucketed_df.select("piece").distinct().count() > 1
    totals_df = with_prefix_sum(
        bucketed_df,
        "before",
        col("n"),
        group=col("kind"),
        piece=col("piece"),
        order=["id"],
    )
    running_totals = Counter()
    for row in totals_df.orderBy("id").collect():
        assert row.before == running_totals[row.kind]
        running_totals[row.kind] += row.n
    assert running_totals.total() == sum(n for *_, n in rows)
