"""Test data builders. Columns omitted from a row default to null."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import schemas


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def order(
    key: str, customer: str | None = "A", status: int | None = 1, amount=None, **more
) -> dict:
    return {
        "partner_order_id": key,
        "customer_code": customer,
        "status": status,
        "payment_amount": None if amount is None else Decimal(amount),
        **more,
    }


def write(batch_id: int, pos: int, row: dict, received: int = 1) -> dict:
    """Return an order row with batch metadata added."""
    return {"batch_id": batch_id, "pos": pos, "received_at": day(received), **row}


def make_attempt(key: str, attempt_no: int, ok: bool, error: str | None = None) -> dict:
    timestamp = day(1 + attempt_no % 28)
    return dict(
        partner_order_id=key,
        attempt=attempt_no,
        attempted_at=timestamp,
        ok=ok,
        error=error,
    )


def registration(key: str, added: int = 1, **more) -> dict:
    return {
        "partner_order_id": key,
        "receipt_path": f"/r/{key}",
        "added_at": day(added),
        **more,
    }


def keys(*order_ids: str) -> list[dict]:
    return [{"partner_order_id": order_id} for order_id in order_ids]


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def snapshots(spark: SparkSession, *payloads: object, request_id: int = 1) -> DataFrame:
    """Build snapshots with IDs starting at 1, JSON-encoding any payload that isn't str or None."""
    rows = [
        {
            "snapshot_id": snapshot_id,
            "request_id": request_id,
            "landed_at": day(1 + snapshot_id % 28),
            "payload": (
                payload if isinstance(payload, str | None) else json.dumps(payload)
            ),
        }
        for snapshot_id, payload in enumerate(payloads, start=1)
    ]
    return make_df(spark, schemas.SNAPSHOTS, rows)


def add_parquet_file(folder: Path, schema: StructType, rows: Iterable[dict]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_landing_file(landing_dir: object, snapshot_id: int, payload: object) -> Path:
    """Write a snapshot to the landing directory, JSON-encoding the payload unless it is bytes."""
    path = Path(str(landing_dir)) / f"snapshot_{snapshot_id}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    if not isinstance(payload, bytes):
        payload = json.dumps(payload, indent=2, ensure_ascii=False).encode()
    path.write_bytes(payload)
    return path


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return in_order(rows)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_file_tree(folder: object) -> dict[str, bytes]:
    root = Path(str(folder))
    paths = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in paths}


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
