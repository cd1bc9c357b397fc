"""Operators for preparing language-model training data.

Every module holds one operator with its own interface and the job that applies
it to a whole table. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Tasks get these functions with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
