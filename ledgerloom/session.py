"""Helpers for configuring a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With isolation enabled, every stream starts its own Python workers and recompiles all code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The service reuses the same few hundred generated classes in every cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 1 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Streams started inside the context keep these settings after it exits.
    """
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def limit_python_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already set.

    Spark's default is 64 MiB. A worker holds several copies of its batch, and one task may chain
    three workers. The setting is not restored, since Spark reads it only at execution time.
    """
    if spark.conf.get(PYTHON_BATCH_SETTING, None) is None:
        spark.conf.set(PYTHON_BATCH_SETTING, str(PYTHON_BATCH_BYTES))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs don't underutilize the cluster.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
