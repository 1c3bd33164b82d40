"""Data skew tests: no single task receives all rows for a hot key.

About a third of the rows in the sample data share one key.
"""

import duckdb
import pytest

from ledgerloom.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.sources.dataset import TABLES, Dataset
from ledgerloom.sources.store import Store
from ledgerloom.streaming.events import FAILURE_ALERTS
from tests.builders import add_parquet_file
from tests.comparison import STATEMENTS, assert_matches_sql

HOT_KEY_ROW_COUNT = 3_000
FILE_COUNT = 4

# Column overrides for the synthetic rows added to each table: one row is copied for each ``n``.
HOT_ORDER_ID_EXPR = "'HOT' AS partner_order_id"
SKEW_EXPRS_BY_TABLE = {
    "order_ledger": [
        "'new-' || n AS partner_order_id, 'HOT' AS customer_code, 'http://hot' AS document_url"
    ],
    "order_batches": [
        f"{HOT_ORDER_ID_EXPR}, 1 AS batch_id, n::INT AS pos, (n // 3 % 2)::INT AS status",
        "2 AS batch_id",
    ],
    "order_deletes": [HOT_ORDER_ID_EXPR],
    "receipt_registry": [
        f"{HOT_ORDER_ID_EXPR}, '/hot/' || n AS receipt_path, 'code-' || n AS customer_code",
        "'gone-' || n AS partner_order_id, md5('') AS md5_hash",
    ],
    "download_attempts": [
        f"{HOT_ORDER_ID_EXPR}, n AS attempt, n % 5 = 0 AS ok",
        "-1 AS attempt",
    ],
}


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for table in TABLES:
        source_sql = f"FROM '{data_root}/sf0.01/{table}.parquet'"
        copies_sql = (
            f"FROM ({source_sql} LIMIT 1) one, range({HOT_KEY_ROW_COUNT}) numbers(n)"
        )
        skew_queries = [
            f"SELECT one.* REPLACE ({overrides}) {copies_sql}"
            for overrides in SKEW_EXPRS_BY_TABLE.get(table, [])
        ]
        skewed_rows = (
            duckdb.sql(" UNION ALL ".join([source_sql, *skew_queries]))
            .to_arrow_table()
            .to_pylist()
        )
        for start in range(FILE_COUNT):
            add_parquet_file(
                folder / f"{table}.parquet",
                TABLES[table],
                skewed_rows[start::FILE_COUNT],
            )
    return folder


@pytest.fixture(autouse=True)
def as_on_large_tables(configure):
    """Simulate large tables, where neither side of a join is small enough to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    configure(HOT_KEY_ROWS_SETTING, 300)


@pytest.mark.parametrize(
    "name",
    [
        "collect_receipts",
        "duplicate_receipts",
        "failure_episodes",
        "last_write_wins",
        "ledger_as_of",
        "linked_customer_codes",
        "maintain_customer_summary",
        "misfiled_receipts",
        "order_status_history",
        "registry_dedup",
        "resume_order_load",
    ],
)
def test_hot_key_is_preaggregated_or_split_across_tasks(
    spark, largest_task, skewed_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(skewed_dir)), STATEMENTS[name], skewed_dir
    )
    assert largest_task() < HOT_KEY_ROW_COUNT


def test_late_arriving_hot_key_rows_are_split_across_tasks(
    spark, layout, largest_task, skewed_dir
):
    dataset = Dataset(spark, skewed_dir)
    store = Store(spark, layout.reports)
    initial_df = dataset["failed_downloads"].selectExpr("*", "false AS ok")

    for batch_filter in ("attempt > 1", "attempt <= 1"):
        FAILURE_ALERTS.append(
            store.latest(),
            dataset["download_attempts"].filter(batch_filter),
            initial_df,
        )
    FAILURE_ALERTS.append(store.latest(), dataset["download_attempts"], initial_df)

    alerts_df = FAILURE_ALERTS.read(spark, layout.reports)
    assert_matches_sql(alerts_df, STATEMENTS["stream_failure_alerts"], skewed_dir)
    assert largest_task() < HOT_KEY_ROW_COUNT
