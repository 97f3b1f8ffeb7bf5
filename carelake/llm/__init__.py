"""Operators that prepare a text corpus for language-model training."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
