"""Storage-independent DataFrame transformations."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few operators that run pandas in tasks ship their code with the job, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
