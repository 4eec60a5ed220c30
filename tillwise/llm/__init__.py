"""Text preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Operators read only the columns listed in their docstrings, so extra input columns never collide
with output columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
