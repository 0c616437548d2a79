"""Build graphs from numeric tables and derive model features from them on Apache Spark."""

import sys

from pyspark import cloudpickle

from tabweave.graph import Graph

__all__ = ["Graph"]

# Pickle the NumPy helpers used inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
