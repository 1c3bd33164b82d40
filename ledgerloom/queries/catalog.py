"""Registry of all queries by name, used by the CLI and other tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.queries import analytics, customers, feed, ledger, receipts, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feed, ledger, customers, receipts, streams, analytics)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
