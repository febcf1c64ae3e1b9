"""Prepare ad click logs and model click-through rate with Spark."""

import sys

from pyspark import cloudpickle

from clickloom.spec import DEFAULT_SPEC, WIDE_SPEC, FeatureSpec

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["DEFAULT_SPEC", "WIDE_SPEC", "FeatureSpec"]
