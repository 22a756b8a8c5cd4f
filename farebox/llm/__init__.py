"""Operators for preparing text corpora: scans, searches, near-duplicate detection, mixing.

Functions of this package travel to Spark's Python workers by value, so executors need
NumPy and PyArrow but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
