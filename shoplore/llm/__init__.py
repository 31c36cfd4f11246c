"""Text corpus preparation for LLM training: filtering, deduplication, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
