"""supportlake: a Spark engine for ingesting, checking, storing and searching support tickets.

Python code that runs on executors (Arrow batch functions and pandas UDFs) is
shipped by value, so workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "workspace"]
