"""Order accounting on Apache Spark: an order ledger, customer summaries and receipts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so the package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
