"""Column expressions for classifying HTTP request outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

SUCCESS_STATUS_CODES = range(200, 400)


def is_success(http_status: Column) -> Column:
    """Return whether the HTTP status is 2xx or 3xx; false if there was no response."""
    return coalesce(
        http_status.between(SUCCESS_STATUS_CODES[0], SUCCESS_STATUS_CODES[-1]),
        lit(False),
    )


def format_http_error(http_status: Column) -> Column:
    """Format a log message for an HTTP error status; null if there was no response."""
    return concat(
        lit("the server answered with HTTP status "), http_status.cast("string")
    )


def classify_attempt(succeeded: Column, was_failing: Column) -> Column:
    """Classify a download attempt by its result and whether the order was already failing."""
    return (
        when(succeeded & was_failing, "recovered")
        .when(succeeded, "ok")
        .when(was_failing, "repeat_failure")
        .otherwise("first_failure")
    )
