"""Preparing text corpora for training language models."""

from pyspark import cloudpickle

import civicstat

# Functions travel to the executors whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(civicstat)
