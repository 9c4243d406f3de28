"""Quayside: prepare, train, evaluate and score sea-freight lateness models on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
