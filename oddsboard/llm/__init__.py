"""Operators that prepare text corpora for language-model training.

Functions of this subpackage run inside Python workers. They are pickled by value, so
executors need no installed copy of the library."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
