"""Operators for preparing language-model training text.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to a
folder of ``<table>.parquet`` files. Functions that run on executors travel with
the job, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
