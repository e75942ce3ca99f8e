"""Operators that prepare text for language-model training: cleaning, dedup, mixing, packing."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
