"""Spark jobs that turn a crawl of a public-procurement portal into a searchable catalogue."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run in tasks by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
