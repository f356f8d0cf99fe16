"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; the function in the same module
that takes ``(spark, folder)`` applies it to the tables of a folder.  Code that
runs in Python workers is sent with the task, so executors need no install of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
