"""Tests for JSON that Spark's parser would round or reject. All payloads are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from ledgerloom.functions.verbatim import normalize_json
from ledgerloom.operators import feed, feed_audit
from ledgerloom.operators.parsing import REPARSED_COLUMN, with_parsed_json
from ledgerloom.plans import importer
from ledgerloom.plans.ledger import read_orders
from ledgerloom.schemas import LONG, REQUESTS, build_schema
from tests.builders import make_df, snapshots, values
from tests.fakes import order_api


def parse_exact_json(text):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def test_ingests_string_of_21_million_characters(spark, layout, trace):
    note = 'Ж "quoted" \\ \n' + "x" * 21_000_000
    payload = json.dumps(
        [{"order_id": 1, "aboutorder_info4": note}, {"order_id": 2}]
    ).encode()
    poll = {"poll_id": 1, "request_id": 1, "body": "a"}
    polls_df = make_df(spark, build_schema(REQUESTS, poll_id=LONG), [poll])
    api = order_api({"a": [(200, payload)]}, trace)
    paths = layout

    ledger = importer.sync_orders(
        spark, polls_df, api, paths.landing, paths.poll_log, paths.ledger
    )

    assert values(paths.read(spark, "polls"), "outcome", "received") == [("landed", 2)]
    notes = dict(values(read_orders(ledger), "partner_order_id", "aboutorder_info4"))
    assert [notes["1"] == note, notes["2"]] == [True, None]


def test_long_numbers_keep_full_precision(spark):
    ids = [
        str(10**39 + 1),
        str(10**39 + 2),
        "9" * 5_000,
        "1e2",
        "0." + "3" * 50,
        "9" * 38,
        "-7",
    ]
    payload = (
        "["
        + ",".join(f'{{"order_id": {key}, "internal_id": [{key}]}}' for key in ids)
        + "]"
    )
    snapshots_df = snapshots(spark, payload)

    orders_df = feed.get_valid_orders(feed.inspect_snapshots(snapshots_df))
    classified = values(
        feed.classify_records(feed.explode_records(snapshots_df)),
        "pos",
        "order_id",
        "record",
    )

    expected = [(pos, key, f"[{key}]") for pos, key in enumerate(ids)]
    assert values(orders_df, "pos", "partner_order_id", "transaction_id") == expected
    assert [key for _, key, _ in classified] == ids
    assert [parse_exact_json(record) for *_, record in classified] == parse_exact_json(
        payload
    )
    profile = values(
        feed_audit.profile_field_types(snapshots_df),
        "member",
        "json_type",
        "occurrences",
    )
    assert profile == [("internal_id", "array", 7), ("order_id", "number", 7)]


def test_amounts_in_scientific_notation_keep_cent_precision(spark):
    expected = {
        "1.23456789012345678e15": (Decimal("1234567890123456.78"), "ok"),
        "1e-400": (Decimal("0.00"), "ok"),
        "2.004" + "9" * 60: (Decimal("2.00"), "ok"),
        "-0E-400": (None, "blank"),
        "1e400": (None, "bad"),
    }
    snapshots_df = snapshots(
        spark, *(f'[{{"order_id": 1, "payment_amount": {n}}}]' for n in expected)
    )

    amounts_df = feed.extract_record_amounts(feed.explode_records(snapshots_df))
    inspected_df = feed.inspect_snapshots(snapshots_df, lenient=True)

    assert [row[2:] for row in values(amounts_df)] == list(expected.values())
    columns = ("snapshot_id", "payment_amount")
    assert values(inspected_df, *columns) == values(amounts_df, *columns)


def test_deeply_nested_json_is_parsed_and_validated(spark):
    nested_json = '[{"a\\"]":' * 20_000 + "1e5" + "}]" * 20_000
    record = f'{{"aboutorder_info1":{nested_json},"order_id":1}}'
    snapshots_df = snapshots(spark, f"[{record}]", f"[{record.replace('1e5', '1e')}]")

    inspected_df = feed.inspect_snapshots(snapshots_df)

    assert values(feed.get_valid_orders(inspected_df), "aboutorder_info1") == [
        (nested_json,)
    ]
    assert values(
        feed.get_rejected_snapshots(inspected_df), "snapshot_id", "reason"
    ) == [(2, "malformed")]


def test_forged_end_marker_is_rejected_as_malformed(spark):
    end_marker = spark.range(1).select(xxhash64(lit("[]"))).first()[0]
    inspected_df = feed.inspect_snapshots(
        snapshots(spark, f'[],"{end_marker}"] junk', "[NaN]")
    )
    assert values(inspected_df, "reason") == [("malformed",)] * 2


def test_payload_exceeding_spark_limits_is_rejected_as_too_large(spark):
    inspected_df = feed.inspect_snapshots(
        snapshots(spark, [{"order_id": 1, "n" * 60_000: 1}])
    )
    assert values(inspected_df, "reason") == [("too_large",)]


def test_only_potentially_lossy_payloads_are_reparsed(spark):
    safe_payload = [{"order_id": "3e5", "payment_amount": 12.5, "internal_id": 10**30}]
    parsed_df = with_parsed_json(snapshots(spark, safe_payload, "[1e5]"), "payload")
    assert values(parsed_df, "snapshot_id", REPARSED_COLUMN) == [(1, False), (2, True)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


JSON_FRAGMENTS = [*'[]{}",:\\ 1-e.', "[" * 99, "]" * 99, '"a"', '{"a":', "null"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=8).map("".join),
    st.sampled_from([0, 100, 199]),
)
def test_normalize_json_accepts_same_inputs_as_json_loads(inner, depth):
    text = "[" * depth + inner + "]" * depth
    if normalize_json(text) is None:
        with pytest.raises(ValueError):
            json.loads(text)
    else:
        assert json.loads(f"[{text}]") and json.loads(f"[{normalize_json(text)}]")
