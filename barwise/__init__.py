"""barwise: market bar research on Spark.

Ingest and clean a 5-minute bar lake, build indicators and cross-sectional
features, join them point in time, detect entries, label outcomes, screen
features, validate models and rank strategy variants, all as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas kernels) call helpers from this package.  Pickling the
# package by value lets executors run them without installing it first.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
