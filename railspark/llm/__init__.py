"""Operators that prepare a text corpus for language-model training.

Every module holds one operator over DataFrames of texts; ``jobs`` applies
them to the ``documents``, ``labels`` and ``benchmark`` tables of a store.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions of this package travel with the tasks that run them, so executors
# need not have it installed.
register_pickle_by_value(sys.modules[__name__])
