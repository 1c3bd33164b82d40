"""Source mixing to target weights using weighted fair queueing.

Each source enqueues its documents in shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target.
When sorted by finish time, any contiguous range of the queue has the target source proportions, so
the mix is the queue truncated at the word budget. Only ids and sizes are sorted, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import with_text_results
from ledgerloom.llm.ordering import hash_bucket, with_range_bucket, with_prefix_sum
from ledgerloom.llm.tables import replicate_rows
from ledgerloom.operators.keyed import join_null_safe
from ledgerloom.operators.skew import broadcast_if_small
from ledgerloom.scratch import materialize


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in ``corpus``.

    ``offered`` has a ``row`` id, ``size``, ``source_size`` and ``target`` for each input row.
    ``schedule`` has one entry per sampled copy of a row, with its ``epoch``, virtual ``finish``
    time and ``offset``, the number of words that precede it in the mix.
    """

    corpus: DataFrame
    offered: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each candidate row with ``copies`` (times sampled) and ``taken`` (total words)."""
        counts_df = self.schedule.groupBy("row").agg(count("*").alias("copies"))
        report_df = self.offered.join(counts_df, "row", "left").fillna({"copies": 0})
        return report_df.withColumn("taken", col("copies") * col("size")).drop(
            "row", "identity"
        )

    def documents(self) -> DataFrame:
        """Return the corpus rows with all their columns, once for each time they are sampled."""
        copies_df = self.schedule.select("identity", lit(1).alias("copies"))
        return replicate_rows(self.corpus, _row_key(), copies_df)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    order = [asc_nulls_last("source")]
    sources_df = with_range_bucket(documents.select("source").distinct(), order)
    ranked_df = with_prefix_sum(
        sources_df, "rank", lit(1), group=lit(0), piece=col("piece"), order=order
    )
    weights = lit([float(weight) for weight in weight_cycle])
    return ranked_df.select(
        "source", weights[col("rank") % len(weight_cycle)].alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``documents(doc_id, text, source)`` with ``volume`` times their word count.

    The budget is allocated according to ``weights(source, weight)``. Each target is capped at
    ``epochs`` times the source's size, and the excess is redistributed by weight. Documents are
    never split and the budget is never exceeded, so a source may miss its target by about one
    document.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    multiple weights for a source are summed. Null and empty texts have size 0 and are never
    sampled. Duplicate rows and rows with null ids are queued as separate documents. Ties in finish
    time are broken by hash, so results are deterministic. Empty input yields an empty mix, and
    other columns are ignored regardless of name.
    """
    if volume < 0 or epochs < 1:
        raise ValueError("a mix needs a volume of 0 or more and at least one epoch")
    keyed_df = documents.select(
        "doc_id", "source", "text", _row_key().alias("identity")
    )
    doc_sizes_df = with_text_results(
        keyed_df, "text", "size long", lambda: _count_words
    ).drop("text")
    doc_sizes_df = materialize(
        doc_sizes_df.withColumn("row", monotonically_increasing_id()), "sizes"
    )
    targets_df, budget = _allocate_targets(doc_sizes_df, weights, volume, epochs)
    candidates_df = join_null_safe(
        doc_sizes_df, broadcast_if_small(targets_df), ["source"], "inner"
    )
    order = ["finish", "draw", "row"]
    queue_df = with_prefix_sum(
        with_range_bucket(_compute_finish_times(candidates_df, epochs, seed), order),
        "offset",
        col("size"),
        group=lit(0),
        piece=col("piece"),
        order=order,
    )
    schedule_df = queue_df.filter(col("offset") + col("size") <= budget).drop(
        "piece", "draw"
    )
    return MixPlan(documents, candidates_df, schedule_df)


def _row_key() -> Column:
    content_hash = xxhash64("text", isnull("source"), "source")
    return struct("doc_id", content_hash.alias("content"))


def _count_words(texts: list[str]) -> dict[str, list[int]]:
    return {"size": [len(text.encode().split()) for text in texts]}


def _allocate_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, volume: float, epochs: int
) -> tuple[DataFrame, float]:
    """Return ``(source, source_size, target)``, allocated by water filling, and the word budget.

    The allocation per unit of weight is increased until no additional source is exhausted.
    """
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    joined_df = join_null_safe(
        source_sizes_df, source_weights_df, ["source"], "left"
    ).fillna({"weight": 0})
    sources_df = materialize(joined_df, "sources")
    budget = volume * (sources_df.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight").cast("double")
    capacity = col("source_size") * float(epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, capacity).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    target = least(weight * words_per_weight, capacity).alias("target")
    return sources_df.select("source", "source_size", target), budget


def _compute_finish_times(
    candidates_df: DataFrame, epochs: int, seed: int
) -> DataFrame:
    entries_df = (
        candidates_df.filter("size > 0 AND target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "identity"))
    )
    queue_df = with_prefix_sum(
        entries_df,
        "before",
        col("size"),
        group=struct("source", "epoch"),
        piece=hash_bucket(candidates_df.sparkSession, col("draw")),
        order=["draw", "row"],
    )
    finish_time = expr("(epoch * source_size + before + size) / target").alias("finish")
    return queue_df.select(
        "row", "identity", "doc_id", "source", "size", "epoch", "draw", finish_time
    )
