"""Operators that prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to a directory of tables. Documents
must have ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle UDFs and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
