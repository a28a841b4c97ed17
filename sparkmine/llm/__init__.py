"""Operators for preparing language-model training data.

Each module holds one operator as functions over DataFrames, plus the named query that
applies it to a data folder. Functions that run inside tasks are shipped by value, so
executors need PySpark, NumPy, PyArrow and the tokenizer libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
