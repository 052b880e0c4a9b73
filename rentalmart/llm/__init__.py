"""LLM training data preparation: deduplication, filtering, mixing, tokenization and packaging.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
