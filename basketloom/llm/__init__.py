"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, format and pack them.

Spark handles all partitioning and shuffling; ``kernels`` contains the NumPy routines that run inside its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
