"""Generate annual health-plan expense statements from monthly billing workbooks with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
