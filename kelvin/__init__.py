"""Sensor-stream analytics on Spark.

Keyed temperature readings, raw sensor messages and text lines are analysed
with plain functions from DataFrame to DataFrame: parsing and routing, word
counts, running aggregates, time, session and count windows, late-data
handling, alerts, changelogs, SQL with registered functions, and connectors.
Batch jobs live in :mod:`kelvin.plans`; the stream forms of the stateful jobs
live in :mod:`kelvin.streaming`.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors do
# not need the package installed for the few Arrow-batched Python steps.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
