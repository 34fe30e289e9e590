"""Serialise Python helpers for executors that don't have this package installed."""

from __future__ import annotations

import pickle
import sys
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so executors don't need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code[T](spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object whose class is registered for pickling by value.

    A plain broadcast would pickle the class by reference.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledPayload:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
