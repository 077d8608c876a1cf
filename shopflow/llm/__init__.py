"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
beside it a job of ``(spark, tables_dir)`` that applies it to the ``documents``
table. Operators read only the columns they are told to use, so other columns
of the input, whatever their names, never matter. Functions that run in Python
workers travel with the tasks, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
