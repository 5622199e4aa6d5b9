"""Helpers for broadcasting indexes and vocabularies to the Python workers."""

import pickle
from collections.abc import Callable
from typing import Any

import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _DeferredCall:
    """Unpickles to the result of calling `function(*arguments)`."""

    def __init__(self, function: Callable, *arguments: Any):
        self.call = function, arguments

    def __reduce__(self):
        return self.call


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size with its class definitions, compressed because every executor stores a copy."""
    compressed = zstandard.compress(cloudpickle.dumps(value))
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, _DeferredCall(zstandard.decompress, compressed))
    )
