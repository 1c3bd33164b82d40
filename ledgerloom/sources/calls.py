"""Per-row external calls on the executors, such as HTTP requests and file I/O."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.session import PYTHON_BATCH_BYTES, limit_python_batches

# A task flushes its results to Spark once it has buffered this many bytes of binary content.
MAX_BUFFERED_BYTES = PYTHON_BATCH_BYTES

# Maximum pending calls per thread. Results are yielded in order, so a slow call delays later ones.
_MAX_CALLS_AHEAD = 8

# Number of calls prefetched at a time: enough for a few tasks to saturate a disk's I/O queue.
_PREFETCH_BATCH_SIZE = 256

Call = Callable[..., tuple]

# The arguments of one call, and the post-processing input of each row that shares its response.
_CallGroup = tuple[tuple, list]


def call_per_row(
    df: DataFrame,
    call_factory: Callable[[], Call],
    arg_cols: Sequence[str],
    result_schema: StructType,
    *,
    drop: Sequence[str] = (),
    threads: int = 1,
    share: bool = False,
    then: tuple[str, Call] | None = None,
    announce: Callable[..., None] | None = None,
) -> DataFrame:
    """Call a function with each row's ``arg_cols`` and append the ``result_schema`` columns.

    ``call_factory`` creates the function once per task, so it can reuse a token or connection.
    Columns in ``drop`` are omitted from the output. Each task makes up to ``threads`` concurrent
    calls. With ``share``, consecutive rows with equal arguments are deduplicated into one call.
    ``then`` is a ``(column, function)`` pair whose function maps the row's value in that column
    and the response to the row's results, in the thread that made the call. ``announce`` is a
    prefetch hook, invoked with the arguments of each call in a batch before any of them runs.

    Input and output are streamed in small batches, so task memory doesn't grow with row count.

    Every action on the result repeats the calls, as does a task retry. Materialize the result
    once and work from the written copy.
    """
    limit_python_batches(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_fields = list(to_arrow_schema(result_schema))
    value_col, postprocess = then or (None, lambda _, *response: response)

    def append_results(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        batch = batch.select(passthrough_cols)
        for field, values in zip(result_fields, zip(*results)):
            batch = batch.append_column(field, pa.array(values, field.type))
        return batch

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = deque()

        def iter_groups() -> Iterator[_CallGroup]:
            """Yield call groups across batches, since a batch may have fewer rows than threads."""
            for batch in filter(len, batches):
                pending_batches.append(batch)
                inputs = zip(*(batch[name].to_pylist() for name in arg_cols))
                row_values = batch[value_col].to_pylist() if value_col else repeat(None)
                yield from _group_calls(zip(inputs, row_values), share)

        groups = (
            _prefetch_groups(iter_groups(), announce) if announce else iter_groups()
        )
        results, buffered_bytes = [], 0
        for result in _execute_calls(call_factory(), postprocess, groups, threads):
            results.append(result)
            buffered_bytes += sum(
                [len(value) for value in result if isinstance(value, bytes)]
            )
            if buffered_bytes >= MAX_BUFFERED_BYTES or len(results) == len(
                pending_batches[0]
            ):
                batch, num_completed = pending_batches.popleft(), len(results)
                if num_completed < len(batch):
                    pending_batches.appendleft(batch[num_completed:])
                yield append_results(batch[:num_completed], results)
                results, buffered_bytes = [], 0

    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *result_schema])
    )


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition evenly by the hash of ``keys``, which should uniquely identify a row.

    Rows that trigger calls are small but slow, so size-based partitioning would use too few tasks.
    The keys are rehashed to stop Spark from reusing an earlier join's shuffle and coalescing it.
    """
    return df.repartition(
        num_partitions or default_num_partitions(df.sparkSession), xxhash64(*keys)
    )


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`repartition_by_hash`, but each partition holds one sorted key range.

    Spark evaluates ``df`` twice, the first time to sample the range boundaries.
    """
    partitioned_df = df.repartitionByRange(
        default_num_partitions(df.sparkSession), *keys
    )
    return partitioned_df.sortWithinPartitions(*keys)


def default_num_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped to between one and four partitions per core."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        cores, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * cores)
    )


def _group_calls(
    inputs: Iterable[tuple[tuple, object]], share: bool
) -> Iterator[_CallGroup]:
    if share:
        groups = groupby(inputs, itemgetter(0))
        return ((args, [row_value for _, row_value in group]) for args, group in groups)
    return ((args, [row_value]) for args, row_value in inputs)


def _prefetch_groups(
    groups: Iterator[_CallGroup], announce: Callable[..., None]
) -> Iterator[_CallGroup]:
    while batch := list(islice(groups, _PREFETCH_BATCH_SIZE)):
        for args, _ in batch:
            announce(*args)
        yield from batch


def _execute_calls(
    call: Call, postprocess: Call, groups: Iterable[_CallGroup], threads: int
) -> Iterator[tuple]:
    """Make one call per group and yield each row's result in input order."""

    def process_group(args: tuple, row_values: list) -> list[tuple]:
        response = call(*args)
        return [postprocess(row_value, *response) for row_value in row_values]

    if threads == 1:
        for group in groups:
            yield from process_group(*group)
        return
    with ThreadPoolExecutor(threads) as pool:
        futures = deque()
        for group in groups:
            futures.append(pool.submit(process_group, *group))
            if len(futures) >= threads * _MAX_CALLS_AHEAD:
                yield from futures.popleft().result()
        for future in futures:
            yield from future.result()
