"""Training corpus preparation: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this package. Operators that add columns overwrite existing
columns with the same names and pass all other columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
