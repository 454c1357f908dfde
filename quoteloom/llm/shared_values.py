"""Broadcast a size-bounded model or index together with its code."""

from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)


class PortableBroadcast:
    """A broadcast variable that does not need the value's classes installed on executors."""

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)

    def destroy(self) -> None:
        self._pickled.destroy()
