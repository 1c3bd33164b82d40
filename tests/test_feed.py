"""Tests for validating and flattening snapshots. All invalid payloads are synthetic."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom import schemas
from ledgerloom.operators import feed, feed_audit
from tests.builders import make_df, order, snapshots, values


def make_records_with_member(spark, field, json_values):
    """Build one record per JSON value, with an order ID and ``field`` set to that value."""
    payload = ",".join(f'{{"order_id": 1, "{field}": {text}}}' for text in json_values)
    return feed.explode_records(snapshots(spark, f"[{payload}]"))


def map_inputs_to_results(cases, rows):
    return {text: row[1:] for text, row in zip(cases, rows, strict=True)}


def test_parses_and_classifies_amounts(spark):
    valid = {
        '"12.50"': "12.50",
        "12.5": "12.50",
        '" 12.5 "': "12.50",
        '"0"': "0.00",
        '"-0.0"': "0.00",
        '"+.5"': "0.50",
        '"5."': "5.00",
        "1.005": "1.01",
        '"-1.005"': "-1.01",
        "1005e-3": "1.01",
        '"1E2"': "100.00",
        '"0e50"': "0.00",
        '"1e-999999999"': "0.00",
        "0.004": "0.00",
        '"9999999999999999.994"': "9999999999999999.99",
    }
    blank = ["0", "0.0", "-0.0", "0e3", '""', "false", "null", "[]", "{}"]
    invalid = [
        '"1,5"',
        '"nan"',
        '"1_000"',
        '"1e30"',
        '" "',
        '"[]"',
        '"false"',
        '"1d"',
        '"١٢"',
        "true",
    ]
    invalid += ["[1]", "1e999", '"1e99999999999"', '"9999999999999999.995"']
    expected = {text: (Decimal(amount), "ok") for text, amount in valid.items()}
    expected |= dict.fromkeys(blank, (None, "blank")) | dict.fromkeys(
        invalid, (None, "bad")
    )

    amounts_df = feed.extract_record_amounts(
        make_records_with_member(spark, "payment_amount", expected)
    )

    assert (
        map_inputs_to_results(
            expected, values(amounts_df, "pos", "payment_amount", "verdict")
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_keep_wall_clock_time_in_any_session_time_zone(
    spark, configure, zone
):
    configure("spark.sql.session.timeZone", zone)
    expected = {
        '"2024-03-10T02:30:00.999+03:00"': (datetime(2024, 3, 10, 2, 30), False),
        '"2024-03-10 23:59:59Z"': (datetime(2024, 3, 10, 23, 59, 59), False),
        '"2024-02-29"': (datetime(2024, 2, 29), False),
    }
    expected |= dict.fromkeys(['""', "null", "0", "false", "[]", "{}"], (None, False))
    invalid = [
        '"2025-02-30"',
        '"2025-01-01 24:00:00"',
        '"2025-1-1"',
        '"2025-01-01T10:00"',
        '"0"',
    ]
    invalid += ['" 2025-01-01"', '"0000-01-01"', '"now"', "1735689600", "true"]
    expected |= dict.fromkeys(invalid, (None, True))

    times_df = feed.extract_record_times(
        make_records_with_member(spark, "created_at", expected)
    )

    assert (
        map_inputs_to_results(
            expected, values(times_df, "pos", "created_at", "created_bad")
        )
        == expected
    )


def test_user_field_accepts_any_json_type(spark):
    expected = {
        '{"username": "kim"}': ("object", "kim"),
        '{"username": 7}': ("object", "7"),
        '{"Username": "kim"}': ("object", None),
        '["username"]': ("array", None),
        '"username"': ("string", None),
        "null": ("null", None),
    }
    users_df = feed.extract_record_users(
        make_records_with_member(spark, "responsible_user", expected)
    )
    actual = values(users_df, "pos", "user_type", "responsible_user_username")
    assert map_inputs_to_results(expected, actual) == expected


def test_snapshot_rejection_reasons(spark):
    expected = {
        None: "missing",
        "": "malformed",
        '[{"order_id": 1}, {"ord': "malformed",
        "<html></html>": "malformed",
        "[] trailing text": "malformed",
        "[][]": "malformed",
        "[]]": "malformed",
        "[], []": "malformed",
        "[1,]": "malformed",
        '{"error": "x"}': "not_array",
        "null": "not_array",
        '"[]"': "not_array",
        '[{"order_id": 1}, null]': "bad_record",
        '[{"order_id": 1, "partner": null}]': "bad_record",
        " [ ]\n": None,
        '[{"order_id": null, "partner": null}]': None,
    }
    inspected_df = feed.inspect_snapshots(snapshots(spark, *expected))

    rejected = dict(
        values(feed.get_rejected_snapshots(inspected_df), "payload", "reason")
    )

    assert rejected == {
        payload: reason for payload, reason in expected.items() if reason
    }
    assert feed.get_valid_orders(inspected_df).isEmpty()


def test_duplicate_json_keys_keep_last_value(spark):
    inspected_df = feed.inspect_snapshots(
        snapshots(spark, '[{"order_id": "a", "order_id": "b"}]')
    )
    assert values(feed.get_valid_orders(inspected_df), "partner_order_id") == [("b",)]


def test_each_string_field_maps_to_its_column(spark):
    record, expected = {}, {}
    for name, data_type, path in schemas.LEDGER_FIELDS:
        if data_type == schemas.STRING:
            *parents, field = path.split(".")
            target = record.setdefault(parents[0], {}) if parents else record
            target[field] = expected[name] = f" Клиент {name} "

    [row] = feed.get_valid_orders(
        feed.inspect_snapshots(snapshots(spark, [record]))
    ).collect()

    assert {name: row[name] for name in expected} == expected


def test_lenient_mode_reports_all_errors_and_keeps_valid_records(spark):
    invalid_record = {
        "order_id": 7,
        "updated_at": 5,
        "additional_info": [],
        "order_status": "paid",
    }
    payload = [{"order_id": 0}, invalid_record, {}, 5, {"order_id": ""}]

    inspected_df = feed.inspect_snapshots(snapshots(spark, payload), lenient=True)

    assert values(feed.get_valid_orders(inspected_df), "pos", "partner_order_id") == [
        (0, "0"),
        (4, ""),
    ]
    invalid_rows = values(
        feed.get_invalid_records(inspected_df), "pos", "order_id", "faults", "record"
    )
    assert [(*row[:3], json.loads(row[3])) for row in invalid_rows] == [
        (1, "7", "additional_info,order_status,updated_at", invalid_record),
        (3, None, "record", 5),
    ]


INVALID = object()


def plain_status(value):
    if value is None:
        return None
    is_integer = type(value) in (int, str) and re.fullmatch(r"[+-]?[0-9]+", str(value))
    return int(value) if is_integer and -(2**31) <= int(value) < 2**31 else INVALID


def plain_time(value):
    if not value:
        return None
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d)?"
    if not isinstance(value, str) or not re.fullmatch(pattern, value[:19]):
        return INVALID
    try:
        return datetime.fromisoformat(value[:19])
    except ValueError:
        return INVALID


def plain_amount(value):
    if not value:
        return None
    try:
        amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except ArithmeticError:
        return INVALID
    return amount if abs(amount) < 10**16 else INVALID


JSON_VALUE_STRATEGY = st.one_of(
    st.sampled_from(
        [None, True, False, "", [], {}, [0], {"a": 1}, 0.5, -2.675, 1e-7, 1e21]
    ),
    st.integers(-(2**32), 2**32),
    st.text("0123456789+-.e ", max_size=7),
    st.decimals(-(10**17), 10**17, places=3).map(str),
    st.datetimes().map(datetime.isoformat),
    st.from_regex(
        r"202[45]-[01][0-9]-[0-3][0-9]( [01][0-9]:[0-6]0:00)?", fullmatch=True
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUE_STRATEGY, min_size=60, max_size=60))
def test_conversions_match_python_reference(spark, inputs):
    parsers = {
        "created_at": plain_time,
        "order_status": plain_status,
        "payment_amount": plain_amount,
    }
    expected = []
    for pos, value in enumerate(inputs):
        results = {field: parse(value) for field, parse in parsers.items()}
        invalid_fields = ",".join(
            field for field, result in results.items() if result is INVALID
        )
        parsed_values = [
            None if result is INVALID else result for result in results.values()
        ]
        expected.append((pos, *parsed_values, invalid_fields or None))
    payload = [{"order_id": 1, **dict.fromkeys(parsers, value)} for value in inputs]

    inspected_df = feed.inspect_snapshots(snapshots(spark, payload), lenient=True)

    assert (
        values(inspected_df, "pos", "created_at", "status", "payment_amount", "faults")
        == expected
    )


def make_order_id_records(*order_ids):
    return [{"order_id": order_id} for order_id in order_ids]


def test_only_first_record_of_new_order_counts_as_insert(spark):
    snapshots_df = snapshots(
        spark,
        [*make_order_id_records("x"), 5],
        make_order_id_records("x", "x", None, "old"),
        make_order_id_records("x", 7, "7"),
        "",
        [],
    )
    ledger_df = make_df(spark, schemas.LEDGER, [order("old")])

    counts_df = feed_audit.compute_load_counts(
        feed.inspect_snapshots(snapshots_df), ledger_df
    )

    assert values(counts_df) == [
        (1, False, 2, 0, 0, "bad_record"),
        (2, True, 4, 1, 2, None),
        (3, True, 3, 1, 2, None),
        (4, False, None, 0, 0, "malformed"),
        (5, True, 0, 0, 0, None),
    ]


def test_rejected_order_is_lost_unless_in_later_valid_snapshot(spark):
    snapshots_df = snapshots(
        spark,
        [*make_order_id_records("a", "b"), 5],
        make_order_id_records("a", "c"),
        [*make_order_id_records("b", "c", "c", "old"), 5],
    )
    ledger_df = make_df(spark, schemas.LEDGER, [order("old")])
    assert values(feed_audit.find_lost_orders(snapshots_df, ledger_df)) == [
        ("b", 2, 1, 3, True),
        ("c", 2, 3, 3, False),
        ("old", 1, 3, 3, False),
    ]


def test_overlaps_skip_snapshots_without_orders(spark):
    snapshots_df = snapshots(
        spark,
        make_order_id_records(7, 8, 8),
        [],
        "cut off [",
        make_order_id_records("7", None, 9),
        make_order_id_records(1),
    )
    assert values(feed_audit.count_poll_overlaps(snapshots_df).drop("request_id")) == [
        (1, None, 2, None, False),
        (4, 1, 2, 1, False),
        (5, 4, 1, 0, True),
    ]


def test_field_profile_covers_two_levels_and_skips_array_elements(spark):
    partner = {"internal_id": 1, "zone": {"deep": 1}}
    records = [
        {"partner": partner, "tags": [{"a": 1}]},
        {"partner": {}, "partner.internal_id": None},
    ]

    profile_df = feed_audit.profile_field_types(snapshots(spark, [*records, 5]))

    assert values(
        profile_df, "parent", "member", "json_type", "occurrences", "known"
    ) == [
        (None, "partner", "object", 2, True),
        (None, "partner.internal_id", "null", 1, False),
        (None, "tags", "array", 1, False),
        ("partner", "internal_id", "number", 1, True),
        ("partner", "zone", "object", 1, False),
    ]
