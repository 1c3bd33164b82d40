"""Audit reports for the order feed: load counts, data loss and schema drift."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    stack,
    transform,
    when,
)

from ledgerloom.functions.json_values import json_type
from ledgerloom.functions.outcomes import is_success
from ledgerloom.functions.records import is_known_field
from ledgerloom.functions.verbatim import restored_text
from ledgerloom.operators import feed, parsing
from ledgerloom.operators.keyed import filter_to_incoming_orders, with_membership
from ledgerloom.operators.sequences import Sequences
from ledgerloom.operators.skew import HotKeys, with_group_totals
from ledgerloom.schemas import LONG, ORDER_KEY
from ledgerloom.scratch import materialize

COUNTED_COLUMNS = ("snapshot_id", "reason", "records", "faults", ORDER_KEY)


def compute_load_counts(inspected: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the records ``received``, ``added`` and ``updated`` per snapshot.

    Only the first record of a new order counts as an insert; every other valid record is an update,
    even if it changes nothing. ``inspected`` must contain ``COUNTED_COLUMNS`` and is read more than
    once, so it should be materialized.
    """
    snapshot_counts = inspected.groupBy("snapshot_id", "reason", "records").agg(
        count_if(feed.is_valid_order()).alias("applied")
    )
    first_deliveries = (
        inspected.filter(feed.is_valid_order())
        .groupBy(ORDER_KEY)
        .agg(F.min("snapshot_id").alias("snapshot_id"))
    )
    existing = filter_to_incoming_orders(ledger, first_deliveries)
    insert_counts = (
        first_deliveries.join(existing, ORDER_KEY, "left_anti")
        .groupBy("snapshot_id")
        .count()
    )
    added = coalesce("count", lit(0))
    return snapshot_counts.join(insert_counts, "snapshot_id", "left").select(
        "snapshot_id",
        isnull("reason").alias("accepted"),
        col("records").alias("received"),
        added.alias("added"),
        (col("applied") - added).alias("updated"),
        "reason",
    )


def find_lost_orders(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find orders whose latest records were in rejected snapshots and were never redelivered."""
    deliveries = materialize(
        feed.check_snapshots(snapshots, lenient=True)
        .filter(isnotnull(ORDER_KEY))
        .select(ORDER_KEY, "snapshot_id", isnull("first_bad_pos").alias("loaded")),
        "deliveries",
    )
    last_loaded = F.max(when(col("loaded"), col("snapshot_id")))
    hot_keys = HotKeys.find(deliveries, ORDER_KEY)
    lost_orders = (
        with_group_totals(deliveries, hot_keys, {"last_loaded": last_loaded})
        .filter("last_loaded IS NULL OR snapshot_id > last_loaded")
        .groupBy(ORDER_KEY, "last_loaded")
        .agg(
            count("*").alias("lost_records"),
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
    )
    return (
        with_membership(
            lost_orders,
            filter_to_incoming_orders(ledger, deliveries.filter("NOT loaded")),
            "in_ledger",
        )
        .withColumn("never_loaded", isnull("last_loaded") & ~col("in_ledger"))
        .drop("last_loaded", "in_ledger")
    )


def count_poll_overlaps(snapshots: DataFrame) -> DataFrame:
    """Count the orders each snapshot shares with the previous snapshot of the same request.

    A poll fetches one page of the latest orders. No overlap with the previous poll indicates a
    possible gap: more than a page of orders may have been placed in between, and the rest missed.
    """
    parsed = parsing.with_parsed_json(snapshots, "payload")
    records = parsing.document_as("array<struct<order_id: string>>")
    order_ids = transform(records["order_id"], restored_text)
    pages = (
        parsing.with_column_evaluated_once(
            parsed, "orders", array_distinct(array_compact(order_ids))
        )
        .filter(array_size("orders") > 0)
        .select("snapshot_id", "request_id", "orders")
    )
    poll_sequences = Sequences(snapshots, "request_id", ["snapshot_id"], distinct=True)
    overlap_count = array_size(array_intersect("orders", "previous.orders")).cast(LONG)
    return poll_sequences.line_up(pages, previous=["snapshot_id", "orders"]).select(
        "snapshot_id",
        "request_id",
        col("previous.snapshot_id").alias("previous_snapshot_id"),
        array_size("orders").cast(LONG).alias("order_count"),
        overlap_count.alias("shared_orders"),
        overlap_count.eqNullSafe(0).alias("possible_gap"),
    )


def profile_field_types(snapshots: DataFrame) -> DataFrame:
    """Count occurrences of each JSON type per record field, including one level of nesting."""
    objects = parsing.document_as("array<map<string, variant>>")
    children = col("value").try_cast("map<string, variant>")
    # Inferring an object's full schema is expensive, and only its top-level type is needed.
    field_type = when(children.isNotNull(), "OBJECT").otherwise(
        schema_of_variant("value")
    )
    fields = (
        parsing.with_parsed_json(snapshots, "payload")
        .select("landed_at", explode(objects).alias("record"))
        .select("landed_at", explode("record").alias("name", "value"))
        .select(
            "landed_at", "name", field_type.alias("type"), children.alias("children")
        )
        .select("*", posexplode_outer("children").alias("index", "child", "value"))
        .withColumn("child_type", schema_of_variant("value"))
    )
    type_counts = fields.groupBy(
        "name",
        json_type(col("type")).alias("type"),
        "child",
        json_type(col("child_type")).alias("child_type"),
    ).agg(
        count_if(coalesce("index", lit(0)) == 0).alias("own_count"),
        count("child").alias("child_count"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    stacked_levels = stack(
        lit(2),
        *(lit(None).cast("string"), "name", "type", "own_count"),
        *("name", "child", "child_type", "child_count"),
    ).alias("parent", "member", "json_type", "occurrences")
    return (
        type_counts.select(stacked_levels, "first_seen", "last_seen")
        .filter(isnotnull("member"))
        .groupBy("parent", "member", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("known", is_known_field(col("parent"), col("member")))
    )


def summarize_api_health(polls: DataFrame) -> DataFrame:
    """Count successful and failed polls per request and day. Supports batch and streaming input."""
    is_unauthorized = col("first_status").eqNullSafe(HTTPStatus.UNAUTHORIZED.value)
    token_renewed = is_unauthorized & col("token_renewed").eqNullSafe(True)
    final_status = when(token_renewed, col("resend_status")).otherwise(
        col("first_status")
    )
    responses = polls.withColumn(
        "payload", when(is_success(final_status), col("payload"))
    )
    succeeded = parsing.is_json()
    return (
        parsing.with_parsed_json(responses, "payload")
        .groupBy("request_id", col("polled_at").cast("date").alias("poll_date"))
        .agg(
            count("*").alias("polls"),
            count_if(token_renewed).alias("renewals"),
            count_if(succeeded).alias("answered"),
            count_if(~succeeded).alias("failed"),
            coalesce(F.sum(parsing.array_length()), lit(0)).alias("received"),
            F.max(when(succeeded, col("polled_at"))).alias("last_answered_at"),
        )
    )
