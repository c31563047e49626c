"""Operators that turn a raw text corpus into training data for language models.

No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
