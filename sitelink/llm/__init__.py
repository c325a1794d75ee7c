"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, operators treat null
text as empty, never truncate text, and return empty output for empty input. Operators that add
columns overwrite existing columns with the same name and pass all others through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
