"""Sequential in-memory algorithms for data that Spark has reduced to a verified, bounded size.

They have no dependencies on the rest of the library and are pickled by value with each task, so
the library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
