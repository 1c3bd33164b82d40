"""Tests for linked customer codes against a brute-force connected components search."""

import random
from collections import defaultdict

import pytest

from ledgerloom.operators.aliases import find_linked_codes
from ledgerloom.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerloom.schemas import LEDGER
from tests.builders import make_df, order, values


def brute_force_aliases(codes_by_order):
    neighbours = defaultdict(set)
    for codes in codes_by_order:
        for code in set(codes) - {None}:
            neighbours[code] |= set(codes) - {code, None}
    rows, component_by_code = [], {}
    for code in sorted(code for code in neighbours if neighbours[code]):
        component = component_by_code.get(code, set())
        frontier = {code} - component
        while frontier:
            component |= frontier
            component_by_code |= dict.fromkeys(frontier, component)
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - component
            )
        rows.append((code, min(component), len(component), len(neighbours[code])))
    return rows


def get_linked_codes(spark, codes_by_order):
    rows = [
        order(str(key), code)
        for key, codes in enumerate(codes_by_order)
        for code in codes
    ]
    input_dfs = make_df(spark, LEDGER, rows[::2]), make_df(
        spark, LEDGER, rows[1::2] + rows[:9]
    )
    return values(find_linked_codes(*input_dfs))


def test_long_chain_forms_one_component(spark):
    codes = random.Random(1).sample([f"c{i}" for i in range(120)], 120)
    orders = [
        *zip(codes, codes[1:]),
        ("", "x"),
        ("x", None),
        ("alone", None),
        ("same", "same"),
    ]
    assert get_linked_codes(spark, orders) == brute_force_aliases(orders)


@pytest.mark.parametrize("hot_key_rows", [15, 10**6], ids=["hot", "plain"])
def test_counts_are_exact_for_orders_with_many_codes(spark, configure, hot_key_rows):
    configure(HOT_KEY_ROWS_SETTING, hot_key_rows)
    rng = random.Random(2)
    codes = [f"c{i}" for i in range(150)]
    orders = [rng.sample(codes, size) for size in [60, 50, 9, 5, 4, *[3, 2] * 20]]
    orders += [("GUEST", code) for code in codes[:40]]
    assert get_linked_codes(spark, orders) == brute_force_aliases(orders)


def test_orders_sharing_many_codes_avoid_pair_explosion(spark, configure, largest_task):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(3)
    codes = [f"c{i}" for i in range(3_000)]
    orders = [rng.sample(codes, 600 + 10 * i) for i in range(16)]

    expected = brute_force_aliases(orders)

    assert get_linked_codes(spark, orders) == expected
    assert largest_task() < sum(row[-1] for row in expected) / 100


def test_unlinked_codes_produce_no_components(spark):
    assert get_linked_codes(spark, [("a",), ("b", None)]) == []
