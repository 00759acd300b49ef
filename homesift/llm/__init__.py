"""Operators that prepare a corpus for training a language model.

Nothing else in the library depends on this package. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
