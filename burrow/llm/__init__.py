"""Operators that prepare text for language-model training, as Spark jobs.

Functions that run inside Python workers are sent along with each job, so the executors need
numpy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
