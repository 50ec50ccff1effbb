"""Preparing text for training language models: one module per operator.

Each module holds the operator as functions on DataFrames, and at its end a
job of ``(spark, data_dir)`` that applies it to a whole table. Nothing else in
the library imports this package.

Task code is pickled by value, so executors need the Python libraries but no
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
