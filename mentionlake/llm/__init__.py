"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise, null text
is treated as empty, other columns pass through unchanged, and an output column replaces an input column
of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
