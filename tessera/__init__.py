"""tessera: event-stream, search, log and metric analytics as PySpark DataFrame jobs.

Every job is a plain function over DataFrames. Sources decode the landed tables
(message log, service logs, metrics, account events, sagas, catalog and
clickstream), operators hold reusable building blocks (windows, interval and
as-of joins, ordered folds, BM25 scoring, counter increases), and ``plans``
hold the named jobs built from them.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Python functions of this library that run on executors (fold steps, the few
# pandas UDFs) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
