"""Turn point-of-sale receipt logs into product segments with Apache Spark."""

import sys

from pyspark import cloudpickle

from shelfspark.session import create_session
from shelfspark.settings import Settings

__all__ = ["Settings", "create_session"]

# Pickle the few functions that tasks call by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
