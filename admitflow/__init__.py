"""admitflow: admissions features, checks, training and scoring on Spark.

Raw applicant records become bronze, silver and gold tables through plain
DataFrame operators; the library profiles and validates them, trains and
evaluates a random forest with MLlib, and scores whole tables or streams of
requests with a decision, a confidence band and a rounded probability.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Ship this package's functions to executors by value, so Python UDFs work on
# clusters where the package is installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
