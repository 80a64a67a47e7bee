"""Operators that prepare large text corpora for language-model training.

Functions that run inside Python workers are shipped by value, so executors need
this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
