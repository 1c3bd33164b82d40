"""Tests that Python workers buffer only a few payloads at a time. All payloads are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, rpad

from ledgerloom.schemas import BINARY, LONG, build_schema
from ledgerloom.sources.calls import call_per_row
from ledgerloom.streaming.runner import AVAILABLE_NOW, start_stream
from tests.builders import add_parquet_file

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
CALLS, PAYLOAD_BYTES = 200, 200_000
MAX_PEAK_MEMORY_BYTES = 8 << 20


@pytest.fixture(autouse=True)
def no_chosen_size(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def measure_peak_memory_bytes(df, sent=0, received=0):
    """Return peak Python memory for one task making ``CALLS`` calls with the given payload sizes."""

    def init_task():
        # Arrow imports pandas for its first array; trigger that first so it is not measured.
        pa.array([0])
        tracemalloc.start()
        remaining_calls = iter(reversed(range(CALLS)))

        def call(_payload):
            _, peak = tracemalloc.get_traced_memory()
            if not next(remaining_calls):
                tracemalloc.stop()
            return peak, bytes(received)

        return call

    payloads_df = df.coalesce(1).select(rpad("id", sent, "x").alias("payload"))
    result_df = call_per_row(
        payloads_df, init_task, ["payload"], build_schema(held=LONG, reply=BINARY)
    )
    call_count, peak_bytes = result_df.agg(count("*"), F.max("held")).first()
    assert call_count == CALLS
    return peak_bytes


def test_task_memory_is_bounded_for_large_inputs(spark):
    assert (
        measure_peak_memory_bytes(spark.range(CALLS), sent=PAYLOAD_BYTES)
        < MAX_PEAK_MEMORY_BYTES
    )


def test_user_configured_batch_size_is_respected(spark, configure):
    configure(MAX_BATCH_BYTES_KEY, 32 << 20)
    assert (
        measure_peak_memory_bytes(spark.range(CALLS), sent=PAYLOAD_BYTES)
        > MAX_PEAK_MEMORY_BYTES
    )


def test_streaming_task_memory_is_bounded(spark, tmp_path):
    schema, memory_peaks = build_schema(id=LONG), []
    add_parquet_file(tmp_path / "polls", schema, ({"id": i} for i in range(CALLS)))
    polls_df = spark.readStream.schema(schema).parquet(str(tmp_path / "polls"))

    def process_batch(batch_df):
        memory_peaks.append(measure_peak_memory_bytes(batch_df, sent=PAYLOAD_BYTES))

    start_stream(
        polls_df, process_batch, tmp_path / "checkpoint", AVAILABLE_NOW
    ).awaitTermination()

    assert max(memory_peaks) < MAX_PEAK_MEMORY_BYTES


def test_task_memory_is_bounded_for_large_responses(spark):
    assert (
        measure_peak_memory_bytes(spark.range(CALLS), received=PAYLOAD_BYTES)
        < MAX_PEAK_MEMORY_BYTES
    )
