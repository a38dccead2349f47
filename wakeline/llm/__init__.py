"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and read other
columns only where documented. Reporting operators return only their output columns, and filtering
operators preserve the input schema, so input column names never collide with generated ones.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
