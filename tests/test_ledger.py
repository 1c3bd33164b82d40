"""Tests for order merges and ledger history."""

from decimal import Decimal

import pytest

from ledgerloom.operators import history, ledger, reports
from ledgerloom.plans import journal
from ledgerloom.plans.ledger import (
    DELETIONS,
    ORDERS,
    delete_orders,
    load_batches,
    merge_orders,
    read_ledger,
    init_ledger,
)
from ledgerloom.queries.ledger import ledger_commit, upsert_orders
from ledgerloom.schemas import BATCHES, DELETES, LEDGER
from tests.builders import day, make_df, order, values, write


def read_ledger_values(spark, layout, *columns):
    return values(read_ledger(spark, layout.ledger), "partner_order_id", *columns)


def test_last_write_replaces_entire_row(spark, layout):
    existing_order = order("1", amount="100", updated_at=day(9))
    init_ledger(
        spark,
        layout.ledger,
        make_df(spark, LEDGER, [existing_order, order("2", amount="5")]),
    )
    batches = [
        write(2, 7, order("1", updated_at=day(1)), received=1),
        write(2, 3, order("1", amount="1", updated_at=day(20)), received=2),
        write(1, 9, order("1", amount="2", updated_at=day(21)), received=3),
    ]

    merge_orders(spark, layout.ledger, make_df(spark, BATCHES, batches))

    assert read_ledger_values(spark, layout, "payment_amount", "updated_at") == [
        ("1", None, day(1)),
        ("2", Decimal(5), None),
    ]
    assert read_ledger(spark, layout.ledger).schema == LEDGER


def test_full_commit_writes_single_directory(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("ledgerloom.scratch._shared_root", lambda _: str(tmp_path))
    sample_dir = str(data_root / "sf0.001")

    committed_df = ledger_commit(spark, sample_dir)

    assert len({file.parent for file in tmp_path.rglob("part-*.parquet")}) == 1
    assert values(committed_df, *LEDGER.names) == values(
        upsert_orders(spark, sample_dir), *LEDGER.names
    )


def test_merge_keys_are_compared_without_normalization(spark, layout):
    similar_keys = ["", " ", "07", "7", "7 ", "A", "a", "e\u0301", "\u00e9"]
    init_ledger(
        spark, layout.ledger, make_df(spark, LEDGER, map(order, similar_keys[::2]))
    )
    batches = [write(1, pos, order(key)) for pos, key in enumerate(similar_keys[1::2])]

    merge_orders(spark, layout.ledger, make_df(spark, BATCHES, batches))

    assert read_ledger_values(spark, layout) == [(key,) for key in similar_keys]


@pytest.mark.parametrize("deliveries", ["0123", "0 1 2 3", "3 2 1 0", "13 02 13"])
def test_merge_is_independent_of_delivery_order(spark, layout, deliveries):
    rows = [
        write(1, 0, order("1", status=10)),
        write(1, 1, order("1", status=11)),
        write(1, 2, order("2", status=12)),
        write(2, 0, order("2", status=20)),
    ]
    for delivery in deliveries.split():
        merge_orders(
            spark,
            layout.ledger,
            make_df(spark, BATCHES, (rows[int(i)] for i in delivery)),
        )
    assert read_ledger_values(spark, layout, "status") == [("1", 11), ("2", 20)]


def test_deletes_are_idempotent_and_superseded_only_by_later_writes(spark, layout):
    init_ledger(
        spark,
        layout.ledger,
        make_df(spark, LEDGER, map(order, ["gone", "kept", "tie"])),
    )
    batches = [
        write(1, pos, order(key), received=5) for pos, key in enumerate(["back", "tie"])
    ]
    delete_days = [
        ("back", 4),
        ("tie", 2),
        ("tie", 5),
        ("gone", 1),
        ("gone", 1),
        ("unknown", 9),
    ]
    deletes = [
        {"partner_order_id": key, "deleted_at": day(day_number)}
        for key, day_number in delete_days
    ]

    for _ in range(2):
        changes = make_df(spark, BATCHES, batches), make_df(spark, DELETES, deletes)
        merge_orders(spark, layout.ledger, *changes)
        assert read_ledger_values(spark, layout) == [("back",), ("kept",)]


def test_completed_batches_are_not_reapplied(spark, layout):
    first = write(1, 0, order("1"))
    second = write(2, 0, order("2"))
    before = load_batches(spark, layout.ledger, make_df(spark, BATCHES, [first]))

    after = load_batches(spark, layout.ledger, make_df(spark, BATCHES, [first, second]))

    assert values(after.changes(ORDERS, before.number), "partner_order_id") == [("2",)]


def test_as_of_read_never_returns_partial_batch(spark, layout):
    def read_statuses_as_of(day_number):
        orders_df = journal.ledger_as_of(spark, layout.journal, day(day_number))
        return values(orders_df, "partner_order_id", "status", "source_batch_id")

    journal.init_journal(
        spark, layout.journal, make_df(spark, LEDGER, [order("1", status=0)])
    )
    multi_day_batch = [
        write(1, 0, order("1"), received=2),
        write(1, 1, order("2"), received=4),
    ]
    later_batch = [write(2, 0, order("1", status=2), received=6)]
    for delivery in (multi_day_batch, multi_day_batch + later_batch):
        version = journal.record_batches(
            spark, layout.journal, make_df(spark, BATCHES, delivery)
        )

    assert read_statuses_as_of(3) == [("1", 0, None)]
    assert read_statuses_as_of(4) == [("1", 1, 1), ("2", 1, 1)]
    assert read_statuses_as_of(6) == [("1", 2, 2), ("2", 1, 1)]
    assert version.read(journal.WRITES).count() == 3


def test_only_last_write_is_compared_with_ledger(spark):
    orders_df = make_df(
        spark, LEDGER, [order("back"), order("blank", None, amount="1")]
    )
    batches = [
        write(1, 0, order("back", status=2)),
        write(1, 1, order("back")),
        write(1, 2, order("blank", "")),
        write(1, 3, {"partner_order_id": "new"}),
    ]
    assert values(ledger.compare(orders_df, make_df(spark, BATCHES, batches))) == [
        ("back", "unchanged", None),
        ("blank", "update", "customer_code,payment_amount"),
        ("new", "insert", None),
    ]


def test_reverting_to_earlier_status_starts_new_period(spark):
    orders_df = make_df(spark, LEDGER, [order("1", status=0), order("idle")])
    batches = [
        write(batch_id, 0, order("1", status=status), received=batch_id)
        for batch_id, status in enumerate([0, None, None, 0], start=1)
    ]
    assert values(
        history.build_status_periods(make_df(spark, BATCHES, batches * 2), orders_df)
    ) == [
        ("1", 1, 0, None, day(2), 1),
        ("1", 2, None, day(2), day(4), 2),
        ("1", 3, 0, day(4), None, 1),
        ("idle", 1, 1, None, None, 0),
    ]


def test_every_column_is_profiled_even_without_updates(spark):
    inserts_df = make_df(spark, BATCHES, [write(1, 0, order("1"))])
    profile = values(
        history.count_field_changes(inserts_df, make_df(spark, LEDGER, []))
    )
    assert profile == [(name, 0, 0, 0, 0) for name in sorted(LEDGER.names[1:])]


def test_shared_transactions_count_null_customer(spark):
    orders = [order("b", None, 0, "5"), order("a", "A", 1), order("c", None, None)]
    rows = [{**row, "transaction_id": ""} for row in orders] + [order("d"), order("e")]
    shared_df = reports.shared_transactions(make_df(spark, LEDGER, rows))
    assert values(shared_df) == [("", 3, 1, 2, None, "a", "c")]


def test_deleted_order_is_reinserted_by_new_write_but_not_by_replay(spark, layout):
    def merge(rows, deletes_df=None):
        merge_orders(spark, layout.ledger, make_df(spark, BATCHES, rows), deletes_df)

    order_ids = ("replayed", "sent again", "sent again late")
    first_batch = [write(1, pos, order(key)) for pos, key in enumerate(order_ids)]
    deletes = [{"partner_order_id": key, "deleted_at": day(5)} for key in order_ids]
    merge(
        [*first_batch, write(7, 0, order("other"), received=7)],
        make_df(spark, DELETES, deletes),
    )

    merge(
        [
            *first_batch,
            write(6, 0, order(order_ids[2]), 6),
            write(8, 0, order(order_ids[1]), 8),
        ]
    )

    assert read_ledger_values(spark, layout) == [
        ("other",),
        ("sent again",),
        ("sent again late",),
    ]


def test_replayed_or_late_delete_does_not_remove_reinserted_order(spark, layout):
    def make_deletes_df(day_number):
        return make_df(
            spark, DELETES, [{"partner_order_id": "x", "deleted_at": day(day_number)}]
        )

    def merge(rows, deletes_df=None):
        return merge_orders(
            spark, layout.ledger, make_df(spark, BATCHES, rows), deletes_df
        )

    init_ledger(spark, layout.ledger, make_df(spark, LEDGER, [order("x")]))
    first_batch = [write(1, 0, order("y"))]
    merge(first_batch, make_deletes_df(2))
    merge([write(2, 0, order("x", status=5), received=5)])

    for stale_delete_day in (2, 4, 1):
        version = merge(first_batch, make_deletes_df(stale_delete_day))
    delete_orders(spark, layout.ledger, make_deletes_df(2))

    assert read_ledger_values(spark, layout, "status") == [("x", 5), ("y", 1)]
    assert values(version.read(DELETIONS), "deleted_at") == [(day(4),)]
    merge(first_batch, make_deletes_df(5))
    assert read_ledger_values(spark, layout, "status") == [("y", 1)]
