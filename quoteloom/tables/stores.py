"""The five tables derived from the quote stream, and their maintenance."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quoteloom import schemas
from quoteloom.operators.quotes import first_arrivals, to_priced_quotes, to_quotes
from quoteloom.runtime import run_concurrently
from quoteloom.settings import Settings
from quoteloom.tables.counts import TotalsTable, WindowTable
from quoteloom.tables.distinct import DeduplicatedLog
from quoteloom.tables.prices import BarTable
from quoteloom.tables.sessions import SessionTable


def cleaned_quote_log(spark: SparkSession, path: str) -> DeduplicatedLog:
    """Return a quote log that deduplicates on every column except the offset."""
    dedup_keys = ["symbol", "trade_value", "trade_time"]
    return DeduplicatedLog(spark, path, schemas.QUOTES, "record_ms", dedup_keys)


class QuoteStores:
    """Totals, window counts, price bars, sessions and deduplicated quotes, in separate folders."""

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ):
        self.spark = spark
        self.totals = TotalsTable(spark, f"{output_dir}/totals")
        self.windows = WindowTable(
            spark, f"{output_dir}/windows", settings.width_ms, settings.retention_ms
        )
        self.bars = BarTable(spark, f"{output_dir}/bars", settings.width_ms)
        self.sessions = SessionTable(spark, f"{output_dir}/sessions")
        self.first_arrivals = cleaned_quote_log(spark, f"{output_dir}/first_arrivals")
        bucketed_logs = [self.bars, self.sessions, self.first_arrivals]
        self.sinks = [self.totals.updates, self.windows.updates, *bucketed_logs]
        self._tables = [self.totals, self.windows, *bucketed_logs]

    def merge(self, quote_log: DataFrame, batch_id: int) -> None:
        """Merge the next batch of the quote log into every store that does not have it yet."""
        quotes = to_quotes(quote_log)
        run_concurrently(
            quote_log.sparkSession,
            lambda: self.totals.merge(quotes, batch_id),
            lambda: self.windows.merge(quotes, batch_id),
            lambda: self.bars.merge(to_priced_quotes(quote_log), batch_id),
            lambda: self.sessions.merge(quotes, batch_id),
            lambda: self.first_arrivals.append(first_arrivals(quotes), batch_id),
        )

    def maintain(self) -> list[str]:
        """Compact every store to its current rows, expire old windows, and reclaim storage.

        Run it between batches. Nothing is removed before all compactions are complete, so a failure
        leaves every store intact. Only folders that this instance wrote are removed; the superseded
        folders of other runs are returned, and may be deleted at any time.
        """
        compactions = (
            table.compact for table in self._tables if table is not self.windows
        )
        run_concurrently(self.spark, self.windows.expire, *compactions)
        return [folder for table in self._tables for folder in table.free_space()]

    def inventory(self) -> DataFrame:
        """Count rows and quotes per store and symbol in all files, including superseded ones."""

        def read_table_files(
            table: TotalsTable | WindowTable | DeduplicatedLog,
        ) -> DataFrame:
            table.folder.create()
            reader = self.spark.read.schema(schemas.TOTALS).option(
                "recursiveFileLookup", "true"
            )
            quote_count = lit(1) if table is self.first_arrivals else col("quote_count")
            store = lit(table.folder.path.rpartition("/")[2]).alias("store")
            return reader.parquet(table.folder.path).select(
                store, "symbol", quote_count.alias("quotes")
            )

        return (
            reduce(lambda acc, df: acc.union(df), map(read_table_files, self._tables))
            .groupBy("store", "symbol")
            .agg(count("*").alias("stored_rows"), F.sum("quotes").alias("quote_count"))
        )
