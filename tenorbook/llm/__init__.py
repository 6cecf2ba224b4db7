"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
