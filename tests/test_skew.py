"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import count, lit

from ledgerloom.operators import skew
from ledgerloom.operators.sequences import Sequences
from ledgerloom.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, with_group_totals
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.schemas import INT, LONG, STRING, build_schema
from tests.builders import make_df, in_order, values
from tests.comparison import STATEMENTS, assert_matches_sql

STEPS_SCHEMA = build_schema(key=STRING, major=LONG, minor=INT, value=INT)


def make_skewed_steps():
    """Return skewed test data as sorted distinct tuples and as shuffled dicts with duplicates.

    The data has two hot keys (one null), extreme sort values and one very frequent ``major``.
    """
    rng = random.Random(7)
    steps = {}
    for key in ["hot"] * 200 + [None] * 100 + list("abcdefgh") * 4:
        major = rng.choice([5, 5, rng.randrange(-50, 50), 2**62 + rng.randrange(9)])
        minor = rng.choice([-(2**31), 2**31 - 1, rng.randrange(10**6)])
        steps[key, major, minor] = rng.choice([1, 1, 1, 2, None])
    steps["hot", None, None] = steps["a", None, None] = 1
    distinct = in_order((*sort_key, value) for sort_key, value in steps.items())
    rows = distinct + rng.sample(distinct, 30) + [distinct[9]] * 100
    rng.shuffle(rows)
    return distinct, [dict(zip(STEPS_SCHEMA.names, row)) for row in rows]


@pytest.fixture(params=[10, 10**6], ids=["split", "plain"])
def threshold(request, configure):
    configure(HOT_KEY_ROWS_SETTING, request.param)


def test_lag_lead_and_run_numbers_match_python_reference(spark, threshold):
    distinct, rows = make_skewed_steps()
    expected = []
    for _, group in groupby(distinct, key=lambda row: row[0]):
        steps, run_no = list(group), 0
        for lag, step, lead in zip([None, *steps], steps, [*steps[1:], None]):
            run_no += lag is None or lag[3] != step[3]
            expected.append((*step[:3], run_no, lag and lag[3:], lead and lead[3:]))

    steps = make_df(spark, STEPS_SCHEMA, rows)
    runs = Sequences(steps, "key", ["major", "minor"]).with_runs(steps, "value")

    assert (
        values(runs, "key", "major", "minor", "run_no", "previous", "following")
        == expected
    )


def test_group_totals_match_python_reference(spark, threshold):
    _, rows = make_skewed_steps()
    sizes = [
        (row["key"], sum(other["key"] == row["key"] for other in rows)) for row in rows
    ]
    df = make_df(spark, STEPS_SCHEMA, rows)

    totals = with_group_totals(df, HotKeys.find(df, "key"), {"size": count("*")})

    assert values(totals, "key", "size") == in_order(sizes)


def test_hot_key_sequence_is_distributed_across_tasks(spark, configure, largest_task):
    configure(HOT_KEY_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(20_000).selectExpr("'hot' AS key", "id * id AS major")

    ranked = Sequences(df, "key", ["major"]).line_up(df, counts={"rank": lit(True)})

    assert values(ranked, "major", "rank") == [(n * n, n + 1) for n in range(20_000)]
    assert largest_task() < 5_000


def test_salted_join_distributes_hot_key_across_tasks(spark, configure, largest_task):
    configure(HOT_KEY_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id < 100, id, 7) AS key")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")

    result = skew.salted_join(
        skewed_df, lookup_df, ["key"], HotKeys.find(skewed_df, "key")
    )

    expected = [(n, -n if n < 50 else None if n < 100 else -7) for n in range(20_000)]
    assert values(result, "id", "value") == expected
    assert largest_task() < 5_000


def test_broadcast_hint_applies_only_within_size_limit(spark, monkeypatch):
    df = spark.range(100)
    assert skew.broadcast_if_small(df) is not df
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    assert skew.broadcast_if_small(df) is df


@pytest.mark.parametrize(
    "name",
    [
        "backfill_page_plan",
        "duplicate_receipts",
        "failure_episodes",
        "misfiled_receipts",
        "order_status_history",
        "poll_overlap_gaps",
        "receipt_fetch",
        "rejected_order_losses",
        "stale_overwrites",
        "stream_failure_alerts",
        "stream_order_changes",
    ],
)
def test_query_matches_reference_sql_with_low_hot_key_threshold(
    spark, configure, data_root, name
):
    configure(HOT_KEY_ROWS_SETTING, 5)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = data_root / "sf0.01"
    assert_matches_sql(QUERIES[name](spark, str(data_dir)), STATEMENTS[name], data_dir)
