"""Operators that turn raw text into language-model training data.

Each module holds one operator as a function of DataFrames, and the query that
applies it to the tables of a data folder.  Operators read the columns they
name and return columns of their own, so further columns of the input, whatever
their names, never collide with what an operator adds.

Functions that run on executors are sent there by value, so the package need
not be installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
