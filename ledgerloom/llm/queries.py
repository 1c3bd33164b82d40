"""Queries that run the corpus operators with production settings, given a session and data folder.

The folder contains ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)`` and ``pages(page_id, url, html)``, each as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    equal_null,
    length,
    lit,
    lower,
    lpad,
    nvl,
    regexp_count,
)

from ledgerloom.llm.decontamination import find_leaks
from ledgerloom.llm.extraction import extract_main_text
from ledgerloom.llm.language import identify_languages, train_dictionaries
from ledgerloom.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from ledgerloom.llm.near_duplicates import find_near_duplicates
from ledgerloom.llm.perplexity import (
    score_perplexity,
    threshold_by_language,
    train_kneser_ney,
)
from ledgerloom.llm.repetition import measure_repetition
from ledgerloom.llm.sharding import assign_shards, build_uniform_tree, get_shard_id
from ledgerloom.llm.tables import read_table, read_texts
from ledgerloom.llm.toxicity import score_toxicity, train_toxicity
from ledgerloom.operators.skew import broadcast_if_small

SHARDS = 40
WEIGHT_CYCLE = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2

# Base quality rules: minimum word count and maximum percentage of words in duplicate 8-grams.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, holding out 25% from training."""
    documents = read_texts(spark, folder)
    held_out = _in_fold(2, of=4)
    model = train_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending"
    )


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repetition and whether it meets the base rules and coverage limits."""
    metrics = measure_repetition(read_texts(spark, folder).select("doc_id", "text"))
    symbol_count = regexp_count(nvl("text", lit("")), lit("[#*$%&|<>]")).cast("long")
    word_count = col("n_words")
    repeated_word_count = col("dup_8gram_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_word_count > MAX_REPEAT_PERCENT * word_count
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        symbol_count.alias("n_symbols"),
        "n_dup_lines",
        repeated_word_count.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & col("within_limits")).alias("kept"),
        *(name for name in metrics.columns if name.endswith("_share")),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more shard were added."""
    text_bytes = nvl("text", lit("")).cast("binary")
    metadata = read_texts(spark, folder).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = get_shard_id(col("doc_id"), build_uniform_tree(SHARDS + 1))
    return assign_shards(metadata, build_uniform_tree(SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and margin, holding out 20% from training."""
    documents = read_texts(spark, folder)
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, train_dictionaries(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_texts(spark, folder, "pages", "page_id"))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items leaked into documents, with each match's position and similarity."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_leaks(read_texts(spark, folder), benchmark)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words the standard mix samples from each document."""
    report = build_standard_mix(read_texts(spark, folder)).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_texts(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity and whether it passes the filter.

    The model is trained on all documents labelled high quality. These are flagged ``trusted`` and
    have lower perplexities than the rest because they are in the training set.
    """
    documents = read_texts(spark, folder)
    high_quality_ids = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_ids = broadcast_if_small(high_quality_ids.distinct())
    model = train_kneser_ney(documents.join(trusted_ids, "doc_id", "left_semi"))
    scored = threshold_by_language(score_perplexity(documents, model))
    flagged = scored.join(
        trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left"
    )
    return flagged.fillna({"trusted": False})


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Build the production mix: source weights cycling 5, 2, 1; 150% volume; at most two epochs."""
    return mix_sources(
        documents,
        assign_cyclic_weights(documents, WEIGHT_CYCLE),
        MIX_VOLUME,
        MIX_EPOCHS,
    )


def _in_fold(fold: int, of: int) -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % of, lit(fold))
