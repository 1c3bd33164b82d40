"""Secret scanning: a high-recall regex finds candidates and a random forest drops false positives.

Only DataFrame functions and Spark ML's DataFrame API are used, so no text leaves the JVM. Only
candidates are shuffled, never documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    lower,
    nvl,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    xxhash64,
)

CONTEXT_CHARS = 48

# Context keywords that suggest a nearby value is a credential or a harmless identifier.
SECRET_WORDS = (
    "token|secret|password|passwd|pwd|key|credentials?|bearer|auth|authorization"
)
NON_SECRET_WORDS = (
    "commit|revision|sha[0-9]*|md5|hash|checksum|digest|etag|uuid|id|version|public"
)
# Path components that indicate sample code or live configuration.
SAMPLE_PATHS = "tests?|examples?|samples?|docs?|readme|fixtures?|mocks?"
SETTINGS_PATHS = (
    "env|conf|config|settings|secrets?|credentials|deploy|prod|ya?ml|ini|properties"
)

# A candidate is a value assigned to a secret-like name, or any long token of key characters that
# is not itself such a name.
_SECRET_NAME_LOOKBEHIND = rf"""(?<=(?i:{SECRET_WORDS})["']?[ \t]{{0,24}}[:=])"""
_ASSIGNMENT_PATTERN = (
    rf"""([:=]{_SECRET_NAME_LOOKBEHIND}[ \t]*+["']?)([^\s"'`,;\x00]{{8,}}+)"""
)
_LONG_TOKEN_PATTERN = rf"""(?<![\w+/-])([\w+/-]{{16,}}+)(?!["']?[ \t]*+[:=]{_SECRET_NAME_LOOKBEHIND})(==?+(?!\w)|)"""
_MARKER = "\x00"


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestRegressionModel
    dictionary: tuple[str, ...]


def find_common_words(documents: DataFrame, size: int = 5_000) -> list[str]:
    """Return the ``size`` most frequent sequences of 4 to 16 ASCII letters, lowercased."""
    matches = regexp_extract_all("text", lit("[A-Za-z]{4,16}+"), 0)
    cased_counts = (
        documents.select(explode(matches).alias("word")).groupBy("word").count()
    )
    counts = cased_counts.groupBy(lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    return [
        row.word for row in counts.orderBy(desc("count"), "word").limit(size).collect()
    ]


def find_candidates(documents: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets from ``documents(doc_id, text, <path_col>)`` to label or score.

    Each row has ``doc_id``, ``path``, zero-based code point offsets ``start`` and ``end``, the
    ``candidate`` value, and up to ``CONTEXT_CHARS`` characters ``before`` and ``after`` it.
    """
    text = replace("text", lit(_MARKER), lit(" "))
    delimited_text = regexp_replace(
        text,
        f"{_ASSIGNMENT_PATTERN}|{_LONG_TOKEN_PATTERN}",
        f"$1{_MARKER}$2$3$4{_MARKER}",
    )
    # ``parts`` alternates between surrounding text (first and last) and candidates (odd indices).
    split_documents = documents.select(
        "doc_id",
        col(path_col).cast("string").alias("path"),
        xxhash64("text").alias("content"),
        explode(array(split(delimited_text, _MARKER))).alias("parts"),
    )
    candidates = split_documents.filter("size(parts) > 1").selectExpr(
        "doc_id",
        "path",
        "content",
        f"""inline(transform(sequence(1, size(parts) - 2, 2), i -> struct(
            i AS place,
            parts[i] AS candidate,
            length(parts[i - 1]) + length(parts[i]) AS advance,
            right(concat_ws('', get(parts, i - 3), get(parts, i - 2), parts[i - 1]),
                {CONTEXT_CHARS}) AS before,
            left(concat_ws('', parts[i + 1], get(parts, i + 2)), {CONTEXT_CHARS}) AS after)))""",
    )
    document_window = Window.partitionBy("doc_id", "path", "content").orderBy("place")
    with_offsets = candidates.distinct().withColumn(
        "end", F.sum("advance").over(document_window)
    )
    start = (col("end") - F.length("candidate")).alias("start")
    return with_offsets.select(
        "doc_id", "path", start, "end", "candidate", "before", "after"
    )


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on labelled ``findings(path, before, candidate, after, is_secret)``.

    The training sample is the ``max_findings`` distinct findings with the smallest hashes. Rows
    with a null label or candidate are dropped, and a null path or context is treated as empty.
    Raises ``ValueError`` unless the sample contains both secrets and false positives.
    """
    words = tuple(dictionary)
    columns = ["path", "before", "candidate", "after", "is_secret"]
    valid_findings = (
        findings.select(columns).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    sampled = valid_findings.orderBy(xxhash64(*columns)).limit(max_findings)
    training_df = sampled.select(
        label, _build_feature_vector(words).alias("features")
    ).cache()
    try:
        if training_df.agg(count_distinct("label")).first()[0] < 2:
            raise ValueError("the findings must hold both secrets and false alarms")
        # With 0/1 labels, a regressor makes the same splits as Gini impurity and predicts the
        # probability. A classifier model would reference the session, which can't be serialized
        # for tasks once it has observed metrics.
        regressor = RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
            seed=seed,
        )
        return SecretModel(regressor.fit(training_df), words)
    finally:
        training_df.unpersist()


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, ``start``, ``end`` and model ``score``.

    ``is_secret`` is true when ``score >= threshold``. Candidate values are omitted so the report
    can be shared. Texts are scanned in full; null or empty texts and empty input produce no rows.
    A null path is treated as empty, null ids are preserved, and duplicate rows are reported once.
    Other columns are ignored.
    """
    candidates = find_candidates(documents, path_col)
    predictions = model.forest.transform(
        candidates.withColumn("features", _build_feature_vector(model.dictionary))
    )
    report = predictions.select(
        "doc_id", "path", "start", "end", col("prediction").alias("score")
    )
    return report.withColumn("is_secret", col("score") >= threshold)


def build_candidate_features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the named feature columns for a finding. Each runs in time linear in its length."""
    value = col("candidate")
    length = F.length("candidate")
    path, before, after = (
        lower(nvl(name, lit(""))) for name in ("path", "before", "after")
    )
    unmatched_chars = F.length(
        regexp_replace(lower(value), _build_longest_word_pattern(dictionary), "")
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / greatest(length, lit(1))

    def contains_keyword(text: Column, keywords: str, suffix: str = "") -> Column:
        return text.rlike(f"(?<![a-z])(?:{keywords})(?![a-z]){suffix}")

    return {
        "length": length,
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "dictionary_coverage": 1 - unmatched_chars / greatest(length, lit(1)),
        "sample_path": contains_keyword(path, SAMPLE_PATHS),
        "settings_path": contains_keyword(path, SETTINGS_PATHS),
        "secret_word_just_before": before.rlike(f"(?:{SECRET_WORDS})[^a-z]*$"),
        "harmless_word_just_before": contains_keyword(
            before, NON_SECRET_WORDS, "[^a-z]*$"
        ),
        "secret_word_near": contains_keyword(before, SECRET_WORDS)
        | contains_keyword(after, SECRET_WORDS),
        "harmless_word_near": contains_keyword(before, NON_SECRET_WORDS)
        | contains_keyword(after, NON_SECRET_WORDS),
        "assigned": before.rlike(r"""[:=]\s*["']?$"""),
        "quoted": before.rlike("[\"']$") & after.rlike("^[\"']"),
    }


def _build_feature_vector(dictionary: Sequence[str]) -> Column:
    features = build_candidate_features(dictionary).values()
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def _build_longest_word_pattern(dictionary: Sequence[str]) -> str:
    """Build a longest-match regex for the dictionary, grouped by two-letter prefix for speed."""
    words = sorted(
        {word.lower() for word in dictionary if word}, key=lambda w: (w[:2], -len(w), w)
    )
    branches = [
        f"{re.escape(prefix)}(?:{'|'.join(re.escape(word[2:]) for word in group)})"
        for prefix, group in groupby(words, lambda word: word[:2])
    ]
    return "|".join(reversed(branches)) or "(?!)"
