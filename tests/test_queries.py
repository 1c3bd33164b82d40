"""Compare every query that has a SQL equivalent against DuckDB on the sample data."""

import json

import pyarrow.parquet as pq
import pytest

from ledgerloom.queries import feed, feed_sql
from ledgerloom.queries.catalog import QUERIES
from tests.comparison import STATEMENTS, assert_matches_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_root, capsys, name):
    data_dir = data_root / "sf0.01"
    result = QUERIES[name](spark, str(data_dir))
    assert_matches_sql(result, STATEMENTS[name], data_dir)

    result.explain()
    plan = capsys.readouterr().out
    assert not [node for node in FORBIDDEN_OPERATORS if node in plan]


def test_scanned_records_match_payload_elements(spark, data_root):
    data_dir = data_root / "sf0.01"
    expected = {}
    for snapshot in pq.read_table(data_dir / "order_snapshots.parquet").to_pylist():
        try:
            payload = json.loads(snapshot["payload"] or "")
        except ValueError:
            continue
        if isinstance(payload, list):
            expected |= {
                (snapshot["snapshot_id"], pos): item for pos, item in enumerate(payload)
            }

    scanned = feed.snapshot_scan(spark, str(data_dir))

    actual = {
        (row.snapshot_id, row.pos): json.loads(row.record) for row in scanned.collect()
    }
    assert actual == expected
    assert_matches_sql(scanned.drop("record"), feed_sql.SNAPSHOT_RECORD_KINDS, data_dir)
