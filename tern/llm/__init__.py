"""Operators for preparing text corpora: filtering, de-duplication, mixing and token output."""

import sys

from pyspark import cloudpickle

# Tasks unpickle these modules' functions by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
