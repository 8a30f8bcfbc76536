"""Payment risk scoring on Spark: ingestion, rules, models, user risk windows and retraining."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few helpers that run inside Python tasks, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
