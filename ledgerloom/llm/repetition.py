"""Repetition quality rules based on the fraction of text in duplicate n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.batches import with_text_results
from ledgerloom.llm.words import HASH_BASE, WHITE_SPACE, TokenizedTexts, prefix_sums

# Maximum fraction of a text's word characters in duplicate n-grams, keyed by n. First occurrences
# count too, so a passage that appears twice reaches 0.30 when each copy is 15% of the text.
NGRAM_LIMITS = {2: 0.60, 3: 0.45, 5: 0.35, 8: 0.32, 10: 0.30}
LINE_LIMIT = 0.20

_COUNT_COLUMNS = ("n_words", "word_chars", "n_dup_lines")


def measure_repetition(
    documents: DataFrame,
    ngram_limits: Mapping[int, float] = NGRAM_LIMITS,
    line_limit: float = LINE_LIMIT,
) -> DataFrame:
    """Add repetition metrics for ``text`` and a ``within_limits`` flag, without a shuffle.

    Text is tokenized on ASCII whitespace. The metric columns are:

    - ``n_words`` and ``word_chars``, the number of code points in words;
    - for each n in ``ngram_limits``, ``dup_<n>gram_words``, the number of words covered by n-grams
      that repeat within the text, and ``dup_<n>gram_share``, their fraction of ``word_chars``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line, and
      ``dup_line_share``, their fraction of the characters in non-blank lines.

    Limits are inclusive. Null and empty texts get all-zero metrics and pass, and long texts are not
    truncated. Duplicate rows are each measured. Other columns pass through unchanged, including
    nulls, but those with the same names as the outputs are overwritten.
    """
    lengths = sorted(ngram_limits)
    if lengths and lengths[0] < 1:
        raise ValueError("n-grams have at least one word")
    result_fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        "dup_line_share double"
    ]
    result_fields += [
        f"dup_{n}gram_words long, dup_{n}gram_share double" for n in lengths
    ]
    metrics = with_text_results(
        documents,
        "text",
        ", ".join(result_fields),
        lambda: partial(_measure_batch, lengths),
    )
    ngram_checks = [
        col(f"dup_{n}gram_share") <= limit for n, limit in ngram_limits.items()
    ]
    within_limits = reduce(and_, ngram_checks, col("dup_line_share") <= line_limit)
    return metrics.withColumn("within_limits", within_limits)


def _measure_batch(lengths: Sequence[int], texts: list[str]) -> dict[str, Sequence]:
    words = TokenizedTexts.spaced(texts)
    cumulative_chars = prefix_sums(words.ends - words.starts)
    word_chars = np.diff(cumulative_chars[words.bounds])
    results = {"n_words": words.counts, "word_chars": word_chars}
    results["n_dup_lines"], results["dup_line_share"] = zip(
        *map(_measure_duplicate_lines, texts)
    )
    for n, starts in _find_duplicate_ngrams(words, lengths):
        # Clip each n-gram at the start of the next to avoid double-counting overlapping words.
        stops = np.minimum(starts + n, np.append(starts[1:], len(words.hashes)))
        sum_by_text = partial(np.bincount, words.text_of[starts], minlength=len(texts))
        duplicate_chars = sum_by_text(
            weights=cumulative_chars[stops] - cumulative_chars[starts]
        )
        results[f"dup_{n}gram_words"] = sum_by_text(weights=stops - starts).astype(
            np.int64
        )
        results[f"dup_{n}gram_share"] = duplicate_chars / np.maximum(word_chars, 1)
    return results


def _find_duplicate_ngrams(
    words: TokenizedTexts, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length n with the start indices of the n-grams that repeat within their text.

    A rolling hash is extended by one word per step. An n-gram can only repeat if its prefix does,
    so few candidates remain to be sorted after the first steps.
    """
    starts = np.arange(len(words.hashes))
    text_ends = words.bounds[words.text_of + 1]
    hashes = words.text_of.astype(np.uint64)
    for n in range(1, max(lengths, default=0) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * np.uint64(HASH_BASE) + words.hashes[starts + n - 1]
        if n in lengths:
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            is_duplicate = counts[inverse] > 1
            starts = starts[is_duplicate]
            hashes = hashes[is_duplicate]
            yield n, starts


def _measure_duplicate_lines(text: str) -> tuple[int, float]:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    unique_lines = set(lines)
    total_chars = sum(map(len, lines))
    return len(lines) - len(unique_lines), (
        total_chars - sum(map(len, unique_lines))
    ) / max(total_chars, 1)
