"""Preparation of training text for language models.

Quality rules, token totals, duplicate removal (by documents, passages and
near copies), benchmark decontamination, source mixing, sharding, toxicity
scoring and main-text extraction, each as a function from DataFrames to
DataFrames.  `jobs` holds one function of (spark, root) per operator.

Functions that run inside tasks are sent by value, so executors need no
installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
