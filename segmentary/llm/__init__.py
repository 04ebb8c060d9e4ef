"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies every
operator to the shared text tables. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
