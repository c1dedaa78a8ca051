"""Batch, streaming and model-training jobs for a data team, written as plain functions over Spark DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
