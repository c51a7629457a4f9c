"""Payment-statement analytics on Spark: mask, validate, classify, load and report."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
