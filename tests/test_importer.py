"""Tests for polling the API and loading the landing folder. Corrupt payloads are synthetic."""

import json
import logging
from dataclasses import replace

import pytest

from ledgerloom.plans import importer
from ledgerloom.plans.importer import BAD_RECORDS, LOADS, POLLS, QUARANTINE
from ledgerloom.plans.ledger import delete_orders, read_orders
from ledgerloom.queries.feed import api_order_source
from ledgerloom.schemas import DELETES, LONG, REQUESTS, build_schema
from ledgerloom.sources.dataset import TABLES, Dataset
from tests.builders import (
    add_parquet_file,
    read_file_tree,
    make_df,
    keys,
    write_landing_file,
    values,
)
from tests.fakes import PASSWORD, TOKEN_PREFIX, order_api, read_trace


def make_polls_df(spark, *bodies):
    rows = [
        dict(poll_id=n, request_id=n, body=body)
        for n, body in enumerate(bodies, start=1)
    ]
    return make_df(spark, build_schema(REQUESTS, poll_id=LONG), rows).coalesce(1)


def poll(spark, layout, api, *bodies):
    poll_log = importer.poll_api(
        spark, make_polls_df(spark, *bodies), api, layout.landing, layout.poll_log
    )
    rows = values(
        poll_log.read(POLLS), "poll_id", "sends", "final_status", "outcome", "received"
    )
    return [row[1:] for row in rows]


def get_order_statuses(ledger):
    return values(read_orders(ledger), "partner_order_id", "status")


def test_records_outcome_for_each_poll(spark, layout, trace, tmp_path):
    responses = {
        "fine": [(200, b'[{"order_id": 1}, 5]')],
        "renewed": [(401, b""), (200, b'{"error": "x"}')],
        "refused twice": [(401, b"[]"), (401, b"[]"), (200, b"[]")],
        "silent": [],
        "broken": [(503, b"[]")],
        "html": [(200, b"<html>")],
        "not UTF-8": [(200, b'["\xff"]')],
    }
    assert poll(spark, layout, order_api(responses, trace), *responses) == [
        (1, 200, "landed", 2),
        (2, 200, "landed", None),
        (2, 401, "http_error", None),
        (1, None, "no_reply", None),
        (1, 503, "http_error", None),
        (1, 200, "not_json", None),
        (1, 200, "not_json", None),
    ]
    assert set(read_file_tree(layout.landing).values()) == {
        responses["fine"][0][1],
        b'{"error": "x"}',
    }
    stored_bytes = b"".join(read_file_tree(tmp_path).values())
    assert TOKEN_PREFIX.encode() not in stored_bytes
    assert PASSWORD.encode() not in stored_bytes


def test_token_is_reused_until_rejected(spark, layout, trace, caplog):
    responses = {
        "a": [(200, b"[]")],
        "b": [(401, b""), (200, b"[]")],
        "c": [(401, b"")],
        "d": [],
    }

    outcomes = poll(spark, layout, order_api(responses, trace, logins=2), *responses)

    assert outcomes[2:] == [
        (1, 401, "login_failed", None),
        (0, None, "login_failed", None),
    ]
    bodies, tokens = zip(*(line.split("|") for line in read_trace(trace)))
    assert bodies == ("a", "b", "b", "c")
    assert tokens[0] == tokens[1] != tokens[2] == tokens[3]
    assert tokens[0].startswith(f"Bearer {TOKEN_PREFIX}")
    assert "login_failed for 2 polls" in caplog.messages


def test_token_is_shared_across_tasks_and_runs_until_rejected(
    spark, layout, trace, tmp_path
):
    responses = {
        **dict.fromkeys("abcdefgh", [(200, b"[]")]),
        "expired": [(401, b""), (200, b"[]")],
    }
    api = replace(order_api(responses, trace), connections=4)

    def poll_and_get_tokens(run_id, bodies):
        trace_offset = len(read_trace(trace))
        importer.poll_api(
            spark,
            make_polls_df(spark, *bodies),
            api,
            layout.landing,
            tmp_path / str(run_id),
        )
        return [line.split("|")[1] for line in read_trace(trace)[trace_offset:]]

    [first_token] = set(poll_and_get_tokens(1, "abcdefgh"))
    assert poll_and_get_tokens(2, ["expired"])[0] == first_token
    [second_token] = set(poll_and_get_tokens(3, "abcdefgh"))
    assert second_token != first_token


def test_poll_ids_increase_across_runs(spark):
    def assign_poll_id(request_id):
        requests_df = make_df(
            spark, REQUESTS, [{"request_id": request_id, "body": "{}"}]
        )
        return importer.assign_poll_ids(requests_df).first().poll_id

    assert assign_poll_id(9) < assign_poll_id(1)
    with pytest.raises(Exception, match="request ids must be"):
        assign_poll_id(10**12)


def test_landing_file_unescapes_unicode_and_preserves_values(spark, layout, trace):
    document = ["Клиент 😀", "\\u0416", '"\n\x01', "\ud800"]

    poll(
        spark,
        layout,
        order_api({"a": [(200, json.dumps(document).encode())]}, trace),
        "a",
    )

    [content] = read_file_tree(layout.landing).values()
    assert json.loads(content.decode()) == document
    assert "Клиент 😀" in content.decode()


def test_retried_poll_keeps_and_logs_original_file(spark, layout, trace, tmp_path):
    for attempt, payload in enumerate([b"[1]", b"[2, 3]", b"<html>"]):
        api = order_api({"a": [(200, payload)]}, trace)
        new_log_path = tmp_path / f"log{attempt}"
        poll_log = importer.poll_api(
            spark, make_polls_df(spark, "a"), api, layout.landing, new_log_path
        )
        assert values(poll_log.read(POLLS), "outcome", "received", "error") == [
            ("landed", 1, None)
        ]
    assert list(read_file_tree(layout.landing).values()) == [b"[1]"]


def test_api_source_polls_once_across_multiple_actions(
    spark, trace, tmp_path, monkeypatch
):
    request = {"poll_id": 1, "request_id": 1, "body": "a"}
    for table in ("api_polls", "api_requests"):
        add_parquet_file(tmp_path / f"{table}.parquet", TABLES[table], [request])
    api = order_api({"a": [(200, b'[{"order_id": 7}]')]}, trace)
    monkeypatch.setattr(Dataset, "order_api", lambda _: api)

    records_df = api_order_source(spark, str(tmp_path))

    assert values(records_df) == values(records_df) == [(1, 1, 0, "7")]
    assert len(read_trace(trace)) == 1


def test_sync_is_idempotent_and_does_not_resend_requests(spark, layout, trace):
    api = order_api({"a": [(200, b'[{"order_id": 7, "order_status": "1"}]')]}, trace)
    for _ in range(2):
        locations = layout.landing, layout.poll_log, layout.ledger
        ledger = importer.sync_orders(spark, make_polls_df(spark, "a"), api, *locations)
        assert get_order_statuses(ledger) == [("7", 1)]
        assert values(ledger.read(LOADS)) == [(1, True, 1, 1, 0, None)]
    assert len(read_trace(trace)) == 1


def test_invalid_files_are_quarantined_without_blocking_others(spark, layout, caplog):
    write_landing_file(layout.landing, 9, [{"order_id": "Ж", "order_status": 9}])
    write_landing_file(layout.landing, 10, [{"order_id": "Ж", "order_status": 10}])
    write_landing_file(layout.landing, 11, b'[{"order_id": "lost"}, 5]')
    write_landing_file(layout.landing, 12, b"")
    write_landing_file(layout.landing, 13, b"\xff\xfe")
    layout.landing.write("notes.json", b'[{"order_id": "stray"}]', replace=False)

    with caplog.at_level(logging.INFO, "ledgerloom"):
        ledger = importer.load_landing(spark, layout.landing, layout.ledger)

    assert get_order_statuses(ledger) == [("Ж", 10)]
    assert values(ledger.read(QUARANTINE), "snapshot_id", "reason", "payload") == [
        (11, "bad_record", '[{"order_id": "lost"}, 5]'),
        (12, "malformed", ""),
        (13, "missing", None),
    ]
    assert (
        "2 snapshots loaded, 3 rejected; 1 orders added, 1 updated" in caplog.messages
    )


def test_unreadable_file_is_retried(spark, layout):
    write_landing_file(layout.landing, 1, b"\xff")
    importer.load_landing(spark, layout.landing, layout.ledger)
    write_landing_file(layout.landing, 1, [{"order_id": "a"}])

    ledger = importer.load_landing(spark, layout.landing, layout.ledger)

    assert get_order_statuses(ledger) == [("a", None)]
    assert values(ledger.read(LOADS), "snapshot_id", "accepted") == [(1, True)]
    assert ledger.read(QUARANTINE).isEmpty()


def test_missing_landing_folder_loads_nothing(spark, layout):
    assert (
        get_order_statuses(importer.load_landing(spark, layout.landing, layout.ledger))
        == []
    )


def test_lenient_load_rejects_only_bad_records(spark, layout):
    write_landing_file(layout.landing, 1, [{"order_id": "a", "order_status": 1}])
    write_landing_file(
        layout.landing, 2, [{"order_id": "a", "order_status": "x"}, {"order_id": "b"}]
    )

    ledger = importer.load_landing(spark, layout.landing, layout.ledger, lenient=True)

    flagged = values(
        importer.with_rescued_flag(ledger), "partner_order_id", "status", "rescued"
    )
    assert flagged == [("a", 1, False), ("b", None, True)]
    record = '{"order_id":"a","order_status":"x"}'
    assert values(ledger.read(BAD_RECORDS)) == [(2, 0, "a", "order_status", record)]


def test_quarantine_replay_recovers_orders_without_reverting_later_changes(
    spark, layout
):
    def make_records(status, *order_ids):
        return [
            {"order_id": order_id, "order_status": status} for order_id in order_ids
        ]

    write_landing_file(layout.landing, 1, make_records(1, "before"))
    write_landing_file(
        layout.landing, 2, [*make_records(2, "before", "only", "after", "deleted"), 5]
    )
    write_landing_file(layout.landing, 3, make_records(3, "after"))
    write_landing_file(layout.landing, 4, b"<html>")
    importer.load_landing(spark, layout.landing, layout.ledger)
    delete_orders(spark, layout.ledger, make_df(spark, DELETES, keys("deleted")))

    for _ in range(2):
        ledger = importer.replay_quarantine(spark, layout.ledger)
        assert get_order_statuses(ledger) == [("after", 3), ("before", 2), ("only", 2)]
        assert values(ledger.read(QUARANTINE), "snapshot_id") == [(4,)]
        assert values(ledger.read(BAD_RECORDS), "snapshot_id", "pos") == [(2, 4)]
