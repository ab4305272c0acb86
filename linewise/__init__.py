"""Batch and streaming analytics on ordered event logs, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's Python functions by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
