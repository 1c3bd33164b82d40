"""Synthetic text and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo ni".split(),
    "bb": "sch ung ber keit zü pf ach ölf".split(),
    "cc": "да ро ми сту нев ка жи ло".split(),
}

# Edge cases for which every operator must return a well-defined result.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "123 456 !!!",
    "a\x00b c d",
    "İß ﬁ 😀 漢字",
]


def prose(seed: object, words: int = 80, language: str = "aa") -> str:
    """Generate random ten-word sentences, deterministically for a given seed."""
    rng = random.Random(repr(seed))
    tokens = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(token + "." * (i % 10 == 9) for i, token in enumerate(tokens))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect all rows sorted by ``key``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
