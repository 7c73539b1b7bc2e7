"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Each text is processed by a single
task and must fit in that task's memory; there are no other size limits.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
