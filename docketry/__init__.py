"""Spark jobs for two kinds of Brazilian public lists: court-ordered debt queues and creditor lists."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run on executors work without this package installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
