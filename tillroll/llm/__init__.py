"""Operators that prepare text, web pages, conversations and vectors for training language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
