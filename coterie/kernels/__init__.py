"""NumPy kernels that run inside Spark tasks on edge blocks of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
