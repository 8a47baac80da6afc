"""Broadcast objects of this package to the tasks.

A broadcast is unpickled once per Python worker, so what one task adds to the
object, such as a cache, serves the later tasks of that worker.
"""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast a value of bounded size with the code of its classes, so
    workers need no copy of this package."""
    return spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})


def shared_value(broadcast: Broadcast):
    held = broadcast.value
    if "value" not in held:
        held["value"] = pickle.loads(held["packed"])
    return held["value"]
