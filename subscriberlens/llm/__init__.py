"""Preparing text corpora for language-model training.

Each module holds one operation on documents or web pages: functions from
DataFrames to a DataFrame with parameters of their own, and a ``run_*`` function
that reads a folder of Parquet tables and applies the operation to all of it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors travel by value, so the package
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
