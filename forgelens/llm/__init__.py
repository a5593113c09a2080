"""Operators that turn a raw text corpus into training data for language models.

Task code is pickled by value and shipped with each job, so executors need NumPy, PyArrow, xxhash
and zstandard but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
