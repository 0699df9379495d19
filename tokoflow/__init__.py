"""tokoflow: retail point-of-sale analytics on Spark.

From tables of customers, products, segments, promotions and sales the
library computes recency / frequency / monetary features, clusters buyers
with K-Means into ranked segments, reports on turnover, discounts and
segments, settles batches or streams of shopping carts against promotions
and stock, and validates and maintains the master data.

Every operator is a function from DataFrames to a DataFrame, so operators
compose with ``DataFrame.transform`` and run as ordinary Spark SQL plans.
Jobs in :mod:`tokoflow.plans` read a folder of Parquet tables, run one
operator with its usual parameters and, where the job records something,
write its output under a folder the caller names or the session's
checkpoint folder.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (pandas steps,
# streaming batch handlers) travel by value, so executors do not need the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
