"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its functions are pickled by value with each task, so executors
need its third-party dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
