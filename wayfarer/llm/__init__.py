"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and one thin
query over the raw tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the job and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
