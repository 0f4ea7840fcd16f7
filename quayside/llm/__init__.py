"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. ``queries`` applies each operator to its table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
