"""Business-intelligence jobs for Apache Spark.

``sources`` reads the inputs, ``operators`` provides DataFrame transformations, and ``plans`` (batch) and ``streaming``
combine the two into jobs. ``python -m insightmill --help`` lists the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
