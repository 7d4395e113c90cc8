"""Batch and streaming analytics for a feed of financial news events, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialised with
# their tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
