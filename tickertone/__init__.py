"""Market prices and public sentiment on Spark: ingestion, reports, features and forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
