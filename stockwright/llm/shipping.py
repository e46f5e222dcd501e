"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definitions, which a plain broadcast pickles by reference."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))
