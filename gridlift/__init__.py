"""Measure how a game's tile position on a page affects its turnover, and recommend where to move the tile."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
