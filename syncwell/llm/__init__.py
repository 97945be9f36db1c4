"""Preparation of text corpora for training language models: quality rules, decontamination, token
counts, classifiers, deduplication, tokenisation and chat formatting, as Spark jobs.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value, which need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
