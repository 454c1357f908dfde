"""Helpers for collecting Spark execution metrics in tests."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the local session."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


class RowReadCounter:
    """Counts the rows read from instrumented DataFrames across all actions."""

    def __init__(self, spark: SparkSession):
        self._taken = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._taken.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._taken

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)
