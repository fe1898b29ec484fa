"""Preparation of text corpora for training language models: deduplication, filtering, mixing and sharding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. See ``corpus`` for their shared edge-case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. They still need NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
