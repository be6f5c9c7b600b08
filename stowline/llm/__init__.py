"""Operators that turn raw documents into training data for language models.

Nothing else in the library depends on this package. Documents are rows with a `doc_id` and a `text`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
