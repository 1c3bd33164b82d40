"""Shared pytest fixtures."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerloom.plans.layout import Layout
from ledgerloom.session import build_session

# The event log is only needed for task metrics. Exclude query plan events to keep it small.
_PLAN_EVENTS = ",".join(
    f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
    for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": _PLAN_EVENTS,
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    # Retry failed tasks to match cluster behavior.
    session = build_session("local[4,3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def layout(spark: SparkSession, tmp_path: Path) -> Layout:
    """Return an empty storage layout in a temporary directory."""
    return Layout.below(spark, tmp_path)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_settings = {}

    def set_conf(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def largest_task(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the max shuffle records read by any task in this test."""
    [event_log] = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return event_log.stat().st_size

    start_offset = get_log_size()

    def get_max_shuffle_records() -> int:
        with event_log.open("rb") as file:
            file.seek(start_offset)
            lines = file.read(get_log_size() - start_offset).split(b"\n")[:-1]
        task_metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        )
        records_read = [
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ]
        return max(records_read, default=0)

    return get_max_shuffle_records


@pytest.fixture
def trace(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return the path of the fake services' request log, outside the storage layout."""
    return tmp_path_factory.mktemp("trace") / "requests.txt"
