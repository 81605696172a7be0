"""A Spark data warehouse for the financial data that companies report in their filings."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Serialize library code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
