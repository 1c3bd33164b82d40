"""Helpers for comparing a DataFrame with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerloom.queries import (
    customers_sql,
    feed_sql,
    ledger_sql,
    receipts_sql,
    streams_sql,
)
from ledgerloom.queries.catalog import QUERIES
from ledgerloom.sources.dataset import TABLES

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (feed_sql, ledger_sql, customers_sql, receipts_sql, streams_sql)
    if hasattr(module, name.upper())
}


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = data_dir / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    actual_rows = _row_multiset(actual)
    expected_rows = _row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, rounding floats since the engines' means can differ slightly."""
    columns = [
        [
            f"{value:.12g}" if isinstance(value, float) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return Counter(zip(*columns))
