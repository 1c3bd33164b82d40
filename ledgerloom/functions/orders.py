"""Column expressions for orders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, try_divide, when

from ledgerloom.schemas import LONG, TIMESTAMP_NTZ

COMPLETED_STATUS = 1


def is_completed() -> Column:
    """Return whether the order is completed; false if its status is null."""
    return col("status").eqNullSafe(COMPLETED_STATUS)


def completed_amount() -> Column:
    """Return the payment amount if the order is completed, otherwise null."""
    return when(is_completed(), col("payment_amount"))


def exact_mean(amount: Column) -> Column:
    """Average decimal amounts using an exact sum, so the result is independent of row order."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def numeric_transaction_id() -> Column:
    """Return the API's pagination key: the transaction id as a long, if it is 1 to 18 digits."""
    transaction_id = col("transaction_id")
    return when(transaction_id.rlike(r"\A\d{1,18}\z"), transaction_id.try_cast(LONG))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, avoiding the Python-to-session time zone shift of ``lit``."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast(TIMESTAMP_NTZ)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions; null if there are none."""
    names = [when(conditions[name], name) for name in sorted(conditions)]
    return when(reduce(or_, conditions.values()), concat_ws(",", *names))
