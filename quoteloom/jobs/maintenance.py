"""Compact changelogs and incrementally update count tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators.columns import aggregate
from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.joins import lookup_join
from quoteloom.runtime import truncate_lineage
from quoteloom.sources.datasets import Snapshot
from quoteloom.tables.counts import TotalsTable, WindowTable
from quoteloom.tables.loads import merge_load


def compact_log(
    changelog: DataFrame, keys: Sequence[str], target_dir: str
) -> DataFrame:
    """Write each key's latest record, including tombstones, to a new path and return the result."""
    compacted = Snapshot(changelog.sparkSession, target_dir, changelog.schema)
    return compacted.replace(get_latest_per_key(changelog, keys))


class CountTables:
    """Incrementally loaded totals and window counts, always read as of the same load."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.totals = TotalsTable(spark, f"{output_dir}/totals")
        self.windows = WindowTable(spark, f"{output_dir}/window_counts")

    def merge(self, quotes: DataFrame, load_id: int) -> None:
        """Merge a load idempotently. Reusing a ``load_id`` for different quotes is rejected."""
        merge_load([self.totals, self.windows], quotes, load_id)

    def last_load(self) -> int:
        """Return the id of the latest load committed to both tables."""
        return min(self.totals.updates.last_batch(), self.windows.updates.last_batch())

    def report(self) -> DataFrame:
        """Return each window's count before and after the latest load, with its symbol's total."""
        load_id = self.last_load()
        windows = aggregate(
            self.windows.updates.read_batches(load_id - 1, load_id)
            .union(self.windows.records(load_id - 1))
            .groupBy("symbol", "start_time"),
            old_count=f"max(if(batch < {load_id}, quote_count, 0))",
            quote_count="max(quote_count)",
        )
        totals = self.totals.read(load_id).withColumnRenamed(
            "quote_count", "total_count"
        )
        return lookup_join(truncate_lineage(windows), totals, ["symbol"])
