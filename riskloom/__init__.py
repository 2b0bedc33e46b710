"""Spark jobs for a card lender's credit-risk features, models and monitoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so they ship with task closures and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
