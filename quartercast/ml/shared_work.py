"""Broadcast task code to the executors once and reuse it across the hundreds of short jobs in a fit.

This package's functions are pickled by value. Pickling them for every job, and the garbage collection that a Python
worker runs after every task, would each take about as long as a short task itself.
"""

import gc
import pickle
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class _CallOnUnpickle:
    """Unpickles to the result of ``function(*args)``."""

    def __init__(self, function: Callable, *args):
        self._call = function, args

    def __reduce__(self) -> tuple:
        return self._call


class SharedWork:
    """Broadcasts a bounded-size object together with its code. Each Python worker loads it once and caches it.

    The worker then calls ``gc.freeze`` to exclude its existing objects, mostly imported modules, from later garbage
    collections.
    """

    def __init__(self, spark: SparkSession, work: object):
        payload = _CallOnUnpickle(
            pickle.loads, cloudpickle.dumps(work)
        ), _CallOnUnpickle(gc.freeze)
        self._broadcast = spark.sparkContext.broadcast(payload)

    def task(
        self, method: Callable, argument: object
    ) -> Callable[[Iterator], Iterator]:
        """Wrap ``method(work, argument, batches)`` as a partition function. Only ``argument`` is sent per job."""
        broadcast = self._broadcast
        method_name = method.__name__
        return lambda batches: getattr(broadcast.value[0], method_name)(
            argument, batches
        )

    def close(self) -> None:
        """Destroy the broadcast variable, releasing the executors' copies."""
        self._broadcast.destroy()
