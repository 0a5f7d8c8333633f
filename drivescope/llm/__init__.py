"""Operators that prepare text, vectors and conversations for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code, so executors need only numpy, pyarrow, xxhash and zstandard.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
