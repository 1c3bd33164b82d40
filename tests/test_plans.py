"""Check physical plans for operations that would not scale to a large ledger."""

import re

import pytest

from ledgerloom.operators import feed, ledger, receipts
from ledgerloom.operators.parsing import REPARSED_COLUMN
from ledgerloom.plans.layout import compact_tables
from ledgerloom.plans.ledger import (
    ORDERS,
    ensure_bucketed,
    merge_orders,
    read_ledger,
    init_ledger,
)
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.schemas import BATCHES, LEDGER
from ledgerloom.sources.dataset import Dataset
from tests.builders import add_parquet_file, make_df, order, values, write


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_downstream_operators(plan_text, marker):
    """Return the operators downstream of the plan line containing ``marker``, nearest first."""
    lines = [
        re.match(r"([ :+-]*)(\w*)(.*)", line).groups()
        for line in plan_text.splitlines()
    ]
    [start] = [
        index for index, (_, _, details) in enumerate(lines) if marker in details
    ]
    operators, depth = [], len(lines[start][0])
    for indent, name, _ in reversed(lines[:start]):
        if len(indent) < depth:
            operators.append(name)
            depth = len(indent)
    return operators


def is_shuffled_before_join(plan_text, marker):
    operators = get_downstream_operators(plan_text, marker)
    return next(op for op in operators if op.endswith(("Exchange", "Join"))).endswith(
        "Exchange"
    )


@pytest.mark.parametrize(
    "lookup",
    [ledger.classify, ledger.compare, ledger.new_orders, ledger.matched_orders],
)
def test_small_batch_does_not_shuffle_ledger(
    spark, configure, data_root, tmp_path, plan, lookup
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    configure("spark.sql.maxMetadataStringLength", 1000)
    add_parquet_file(tmp_path, BATCHES, [write(1, 0, order("1"))])
    orders = Dataset(spark, data_root / "sf0.1")["order_ledger"]

    result = lookup(orders, spark.read.parquet(str(tmp_path)))

    assert not is_shuffled_before_join(plan(result), "order_ledger.parquet")


def test_bucketed_ledger_is_not_shuffled_with_broadcast_disabled(
    spark, configure, layout, plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    init_ledger(
        spark, layout.ledger, make_df(spark, LEDGER, [order(str(n)) for n in range(20)])
    )
    compact_tables(spark, layout, buckets=3)
    compact_tables(spark, layout)
    upserts = [write(1, n, order(str(n), "B")) for n in range(15, 25)]
    merge_orders(spark, layout.ledger, make_df(spark, BATCHES, upserts))
    # The next job may run in a new session where the table is not registered in the catalog.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")

    orders = read_ledger(spark, layout.ledger)

    assert not is_shuffled_before_join(plan(orders), "Bucketed: true")
    expected = sorted((str(n), "A" if n < 15 else "B") for n in range(25))
    assert values(orders, "partner_order_id", "customer_code") == expected


def test_compacts_only_at_commit_threshold(spark, layout, monkeypatch):
    monkeypatch.setattr("ledgerloom.plans.ledger.COMMITS_PER_COMPACTION", 2)
    part_counts = []
    for batch_id in (1, 2, 3):
        merge_orders(
            spark,
            layout.ledger,
            make_df(spark, BATCHES, [write(batch_id, 0, order("1"))]),
        )
        part_counts.append(
            len(ensure_bucketed(spark, layout.ledger).parts[ORDERS.name])
        )
    assert part_counts == [1, 2, 1]


def test_in_order_batches_merge_without_reading_ledger(spark, layout, tmp_path):
    init_ledger(spark, layout.ledger, tmp_path / "not there yet")
    for batch_id in (1, 2):
        batch = make_df(
            spark, BATCHES, [write(batch_id, 0, order("1", status=batch_id))]
        )
        merge_orders(spark, layout.ledger, batch)

    add_parquet_file(tmp_path / "not there yet", LEDGER, [order("1"), order("2")])
    orders = read_ledger(spark, layout.ledger)
    assert values(orders, "partner_order_id", "status") == [("1", 2), ("2", 1)]


def test_payload_parsing_has_no_redundant_parse_or_shuffle(spark, data_root, plan):
    snapshots = Dataset(spark, data_root / "sf0.001")["order_snapshots"]
    plan_text = plan(feed.get_valid_orders(feed.inspect_snapshots(snapshots)))
    assert re.findall(r"parseJson\((\w+)", plan_text) == [REPARSED_COLUMN, "concat"]
    assert (plan_text.count("ArrowEvalPython"), plan_text.count("Exchange")) == (1, 0)


def test_pending_receipts_prunes_unused_columns(spark, configure, data_root, plan):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan_text = plan(QUERIES["pending_receipts"](spark, str(data_root / "sf0.001")))
    assert [
        ddl.count(":") for ddl in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ] == [4, 1]


def test_latest_writes_deduplicates_within_partitions_before_shuffle(
    spark, data_root, plan
):
    batches = Dataset(spark, data_root / "sf0.001")["order_batches"]
    operators = get_downstream_operators(
        plan(ledger.get_latest_writes(batches)), "ReadSchema"
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
