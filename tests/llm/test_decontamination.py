"""Tests for leak detection against a brute-force comparison of every window and benchmark item."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm.decontamination import (
    LeakSearchConfig,
    Shingles,
    drop_leaks,
    find_leaks,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    prose,
)

ITEMS = [
    prose(("item", n), word_count) for n, word_count in enumerate([12, 20, 20, 33, 50])
]


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def weighted_shingles(text: str) -> list[tuple[int, int]]:
    words = re.findall(r"[^\W_]+", text.casefold())
    weights = [len("".join(words[pos : pos + 3])) for pos in range(len(words) - 2)]
    return list(zip(Shingles([text], 3).hashes.tolist(), weights, strict=True))


def bag(shingles) -> Counter:
    return Counter(
        {key: weight * count for (key, weight), count in Counter(shingles).items()}
    )


def simhash(shingles) -> np.ndarray:
    signs = [[1 if key >> bit & 1 else -1 for bit in range(64)] for key, _ in shingles]
    return np.array([weight for _, weight in shingles]) @ np.array(signs) > 0


def brute_force_score(text: str, item: str, config: LeakSearchConfig) -> float:
    text_shingles = weighted_shingles(text)
    item_shingles = weighted_shingles(item)
    best_score = 0.0
    for pos in range(len(text_shingles)):
        window = text_shingles[pos : pos + len(item_shingles)]
        similarity = (bag(window) & bag(item_shingles)).total() / (
            bag(window) | bag(item_shingles)
        ).total()
        if similarity >= max(config.min_similarity, best_score):
            if (simhash(window) != simhash(item_shingles)).sum() <= config.radius:
                best_score = similarity
    return best_score


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(radius=6),
        LeakSearchConfig(radius=13, min_similarity=0.6),
        LeakSearchConfig(radius=20, min_similarity=0.3, block_bytes=500),
    ],
)
def test_find_leaks_matches_brute_force(spark, search):
    rng, texts = random.Random(5), []
    for seed in range(60):
        words = rng.choice(ITEMS).split()
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        padding = [prose((seed, side), rng.choice([0, 3, 30])) for side in "lr"]
        texts.append(" ".join([padding[0], *words, padding[1]]))
    pairs = [(d, i) for d in range(len(texts)) for i in range(len(ITEMS))]
    expected = {
        (d, i): score
        for d, i in pairs
        if (score := brute_force_score(texts[d], ITEMS[i], search))
    }
    leaks = find_leaks(
        documents(spark, texts), make_benchmark(spark, ITEMS), search
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.similarity for row in leaks
    } == pytest.approx(expected)
    assert 20 < len(expected) and min(expected.values()) < 1


def test_detects_reworded_and_truncated_items_without_false_positives(spark):
    items = [prose(("long", n), 40).split() for n in range(40)]
    reworded = [
        ["other" if pos % 13 == 6 else word for pos, word in enumerate(i)]
        for i in items
    ]
    truncated = [item[:30] for item in items]
    inserts = [*reworded, *truncated, *[[]] * 40]
    texts = [
        " ".join([prose((n, "l")), *part, prose((n, "r"))])
        for n, part in enumerate(inserts)
    ]
    leaks = find_leaks(
        documents(spark, texts), make_benchmark(spark, map(" ".join, items))
    ).collect()
    assert all(row.doc_id < 80 and row.item_id == row.doc_id % 40 for row in leaks)
    assert len(leaks) >= 76


def test_locates_leak_span_regardless_of_case_punctuation_and_length(spark):
    item = "Die große Straße führt über drei Brücken zum Maß aller Dinge"
    noisy_item = item.upper().replace(" ", "!! ")
    texts = [
        f"Süß, ﬁne: {item}. More",
        f"{prose(1, 150_000)} {noisy_item}",
        f"{item} " * 3_000,
    ]
    texts.append(prose(2))
    rows = collect_sorted_by_id(
        find_leaks(documents(spark, texts), make_benchmark(spark, [item]))
    )
    assert [texts[row.doc_id][row.start : row.end] for row in rows] == [
        item,
        noisy_item,
        item,
    ]
    assert {(row.similarity, row.distance) for row in rows} == {(1.0, 0)} and rows[
        2
    ].start == 0


def test_handles_edge_case_inputs(spark):
    rows = [(None, ITEMS[0], "mine")] * 2 + [
        (n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    items = [(None, ITEMS[0], 1)] * 2 + [(1, None, 1), (2, "", 1), (3, "123 456", 1)]
    items = spark.createDataFrame(items, "item_id long, text string, doc_id int")
    assert [row[:3] for row in find_leaks(df, items).collect()] == [
        (None, None, 1.0)
    ] * 2
    assert collect_sorted_by_id(drop_leaks(df, items)) == rows[2:]
    assert (
        collect_sorted_by_id(drop_leaks(df, items, LeakSearchConfig(block_bytes=60)))
        == rows[2:]
    )
    assert drop_leaks(df, items.limit(0)).count() == len(rows)
    assert find_leaks(df.limit(0), items).count() == 0
    assert "Exchange" not in get_physical_plan(drop_leaks(df, items))
