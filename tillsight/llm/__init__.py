"""Operators that prepare text corpora for training language models.

Documents are DataFrames with the columns ``doc_id`` (long) and ``text``. ``queries`` applies each
operator to a directory of tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
