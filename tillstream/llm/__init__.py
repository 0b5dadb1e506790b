"""Text corpus preparation for language model training: extract, filter, deduplicate, tokenize and pack.

Operators take document DataFrames with an integer `doc_id` column and a `text` column. Null text is
always treated as empty. Nothing else in tillstream depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
