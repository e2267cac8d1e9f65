"""Small Python helpers that process Arrow batches inside Spark tasks.

They are pickled by value, so the library does not need to be installed on the executors. For this
to work, they must not import anything from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
