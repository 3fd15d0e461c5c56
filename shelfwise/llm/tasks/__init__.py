"""Executor-side code that operators run in Python tasks, always on a bounded subset of rows.

These modules are pickled by value, so executors do not need this package installed. They must
therefore not import anything from the rest of the library.
"""

from __future__ import annotations

import pickle
import sys
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def broadcast_with_class(spark: SparkSession, obj: object) -> Broadcast:
    """Broadcast an object along with its class definition. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(obj)))


@dataclass
class _PickledPayload:
    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)
