"""Compression-based language identification: pick the dictionary that compresses a text best."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from ledgerloom.llm.batches import TextBatchFunction, with_text_results
from ledgerloom.llm.tables import temp_column_name

UNDETERMINED = "und"
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 3

# Compress in chunks, because back-references within a long text soon outweigh dictionary matches.
CHUNK_BYTES = 2048

# The margin at which ``score`` reaches 1 - 1/e.
_CONFIDENT_MARGIN = 0.05

# Maps ASCII digits, punctuation and control characters to spaces.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def train_dictionaries(
    labelled_df: DataFrame,
    excerpts: int = 192,
    excerpt_chars: int = 768,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` in ``labelled_df(text, lang)``.

    Each dictionary samples up to ``excerpts`` excerpts of ``excerpt_chars`` characters. Sampling
    takes the text with the lowest hash in each hash bucket, which is deterministic, deduplicates
    texts and pre-aggregates frequent languages before the shuffle. Rows with a null language or no
    letters are ignored. To bound model size, exceeding ``max_languages`` raises ``ValueError``.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_hash = xxhash64("text")
    start = (
        pmod(F.hash("text"), greatest(length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    candidate = struct(
        text_hash.alias("draw"), substring("text", start, excerpt_chars).alias("text")
    )
    buckets = valid_df.groupBy("lang", pmod(text_hash, lit(excerpts)).alias("place"))
    sampled_df = buckets.agg(F.min(candidate)["text"]).orderBy("lang", "place")
    samples_by_language: dict[str, list[bytes]] = {}
    for language, _, text in sampled_df.limit(max_languages * excerpts + 1).collect():
        samples_by_language.setdefault(language, []).append(_normalize_text(text))
    if len(samples_by_language) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        language: b" ".join(texts) for language, texts in samples_by_language.items()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Add ``lang_pred``, ``margin``, ``score`` and ``rejected`` to every row, without a shuffle.

    The full ``text`` is compressed at ``level`` with each dictionary. ``lang_pred`` is the language
    with the smallest output, and ``margin`` is its relative saving over the runner-up, or over
    plain compression if there is only one dictionary. ``score`` maps the margin to 0..1. A text is
    ``rejected`` if its margin is below ``min_margin``. Ties have margin 0 and resolve to the first
    language by name.

    Null texts and texts with no letters are labelled ``und``, scored 0 and rejected. With no
    dictionaries, all other texts are also ``und`` but are not rejected. Duplicate rows are
    preserved. Other columns pass through unless overwritten by an output column of the same name.
    """
    result_schema = "lang_pred string, margin double, score double, rejected boolean"
    identifier_factory = partial(
        _build_language_identifier, dict(dictionaries), min_margin, level
    )
    return with_text_results(documents, "text", result_schema, identifier_factory)


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Drop rows that :func:`identify_languages` rejects, keeping all columns regardless of name."""
    row_col = temp_column_name("row")
    wrapped_df = documents.select(struct("*").alias(row_col), "text")
    identified_df = identify_languages(wrapped_df, dictionaries, min_margin, level)
    return identified_df.filter("NOT rejected").select(f"{row_col}.*")


def _build_language_identifier(
    dictionaries: Mapping[str, bytes], min_margin: float, level: int
) -> TextBatchFunction:
    compressors = {
        language: _build_compressor(content, level)
        for language, content in dictionaries.items()
    }
    baseline_compressor = _build_compressor(b"", level)

    def identify(text: str) -> tuple[str, float, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not compressors or not has_letter:
            return UNDETERMINED, 0.0, 0.0, not has_letter
        content = _normalize_text(text)
        chunks = [
            content[i : i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)
        ]
        sizes = sorted(
            (_get_compressed_size(compressor, chunks), language)
            for language, compressor in compressors.items()
        )
        runner_up_size = (
            sizes[1][0]
            if len(sizes) > 1
            else _get_compressed_size(baseline_compressor, chunks)
        )
        margin = max(1 - sizes[0][0] / runner_up_size, 0.0)
        return (
            sizes[0][1],
            margin,
            1 - math.exp(-margin / _CONFIDENT_MARGIN),
            margin < min_margin,
        )

    result_cols = ("lang_pred", "margin", "score", "rejected")
    return lambda texts: dict(zip(result_cols, zip(*map(identify, texts))))


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_content_size=False
    )


def _get_compressed_size(
    compressor: zstandard.ZstdCompressor, chunks: Sequence[bytes]
) -> int:
    return sum(map(len, map(compressor.compress, chunks)))


def _normalize_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
