"""Training data preparation for language models: cleaning, searching, formatting and packing.

Nothing else in the library depends on this package. Its task code is pickled by value with each
job, so executors need only NumPy, PyArrow, ``xxhash`` and ``tokenizers``, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
