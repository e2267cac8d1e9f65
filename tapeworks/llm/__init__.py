"""Prepare text corpora for training language models.

The rest of the library does not import this package. Its NumPy helpers are pickled by value, so
the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
