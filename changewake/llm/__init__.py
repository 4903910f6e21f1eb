"""Operators that turn web pages, documents and conversations into training data."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
