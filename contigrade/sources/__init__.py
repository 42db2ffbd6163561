"""Input format readers, table storage and file writers."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
