"""Job-market analytics on Apache Spark, from fetched pages to dashboard metrics.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
all readers and writers, and ``plans`` and ``streaming`` the jobs built from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
