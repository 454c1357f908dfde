"""The output datasets of a running service, and the leverage and count queries they serve."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import schemas
from quoteloom.defaults import TOTALS_TOPIC, WINDOWS_TOPIC
from quoteloom.operators import topics
from quoteloom.operators.counts import count_windows_with_first_seq
from quoteloom.operators.intervals import count_past_minutes, count_ranges
from quoteloom.operators.leverage import look_up_leverage
from quoteloom.operators.replies import format_count_replies, with_leverage_reply
from quoteloom.operators.routing import route
from quoteloom.runtime import cached, run_concurrently
from quoteloom.settings import Settings
from quoteloom.sources.datasets import DELTA_ENCODING, BatchLog
from quoteloom.sources.files import Folder
from quoteloom.tables.counts import LiveWindowTable, TotalsTable
from quoteloom.tables.leverage import BY_OFFSET, LeverageTable


def _list_rebuilds(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith("rebuild-")]


class Outputs:
    """All datasets the service stores under one folder. Any session can read them during a run.

    The outputs are written concurrently, and a batch is ``committed`` once all of them contain it.
    Reads stop at the last committed batch, so they never expose a partial batch. If the folder has
    completed rebuilds, the outputs of the latest one are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: Settings = Settings(),
        leverage_order: Sequence[str] = BY_OFFSET,
    ):
        folder = Folder(spark, output_dir)
        completed = [
            name
            for name in _list_rebuilds(folder)
            if folder.exists(f"{name}/_COMPLETE")
        ]
        self.path = output_dir = "/".join([folder.path, *completed[-1:]])
        self.settings = settings
        self.leverage = LeverageTable(spark, f"{output_dir}/leverage", leverage_order)
        self.routed = BatchLog(
            spark,
            f"{output_dir}/routed",
            schemas.ROUTED_QUOTES,
            ["topic"],
            options=DELTA_ENCODING,
        )
        self.totals = TotalsTable(spark, f"{output_dir}/{TOTALS_TOPIC}")
        self.windows = LiveWindowTable(
            spark,
            f"{output_dir}/{WINDOWS_TOPIC}",
            settings.width_ms,
            settings.retention_ms,
        )
        self.sinks = [self.routed, self.totals.updates, self.windows.updates]

        quarantine_dir = f"{output_dir}/quarantine"
        self.quarantine = BatchLog(
            spark, f"{quarantine_dir}/quotes", schemas.REJECTED_QUOTES
        )
        self.skipped_quotes = BatchLog(
            spark, f"{quarantine_dir}/quote_wire", schemas.REJECTED_RECORDS
        )
        self.skipped_leverage = BatchLog(
            spark, f"{quarantine_dir}/leverage_wire", schemas.REJECTED_RECORDS
        )

    @classmethod
    @contextmanager
    def rebuilt(
        cls, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ) -> Iterator["Outputs"]:
        """Yield empty outputs for batch 0, which replace the current ones if the block succeeds."""
        folder = Folder(spark, output_dir)
        last_rebuild_id = int(
            max(_list_rebuilds(folder), default="0").removeprefix("rebuild-")
        )
        name = f"rebuild-{last_rebuild_id + 1:06d}"
        outputs = cls(spark, f"{folder.path}/{name}", settings)
        for log in (*outputs.sinks, outputs.leverage.updates):
            log.reserve_first_batch()
        yield outputs
        folder.create(f"{name}/_COMPLETE")

    def committed(self) -> int:
        """Return the ID of the last batch written to all sinks, or -1 if there is none."""
        return min(sink.last_batch() for sink in self.sinks)

    def route(self, enriched: DataFrame, batch_id: int) -> None:
        """Append each enriched quote in a batch to the output topic for its symbol."""
        routed = route(enriched, self.settings.routes, self.settings.default_topic)
        self.routed.append(routed, batch_id)

    def count(self, quotes: DataFrame, batch_id: int, by_record: bool = True) -> None:
        """Update the totals and window counts from a single aggregation of a batch's quotes.

        Stream time advances with every record if ``by_record``, otherwise only between batches.
        """
        with cached(
            count_windows_with_first_seq(quotes, self.settings.width_ms)
        ) as counts:
            if by_record:
                add_windows = partial(
                    self.windows.merge_counted, quotes, counts, batch_id
                )
            else:
                add_windows = partial(self.windows.add_on_time, counts, batch_id)
            run_concurrently(
                quotes.sparkSession,
                add_windows,
                partial(self.totals.add, counts, batch_id),
            )

    def encoded(self, batch_id: int) -> DataFrame:
        """Encode a batch's records for all five outputs. Quotes keep their offset and timestamp."""
        routed, totals, windows = (log.read_batch(batch_id) for log in self.sinks)
        encoded_windows = topics.encode_windows(windows, self.settings.window_schema_id)
        return topics.encode_routed(routed, self.settings.routed_schema_id).unionByName(
            topics.encode_totals(totals).union(encoded_windows),
            allowMissingColumns=True,
        )

    def messages(self, batch_id: int) -> DataFrame:
        """Return the topic, key and payload of each record a batch added to the five outputs."""
        return self.encoded(batch_id).select(*schemas.MESSAGES.names)

    def content(self) -> DataFrame:
        """Union all five outputs: the routed quotes and the latest update of each count."""
        last_batch_id = self.committed()
        counts = (
            table.published(last_batch_id) for table in (self.totals, self.windows)
        )
        return topics.union_outputs(self.routed.read(through=last_batch_id), *counts)

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Look up the current leverage for each request."""
        return look_up_leverage(requests, self.leverage.live())

    def count_ranges(self, requests: DataFrame) -> DataFrame:
        """Count the quotes in each requested interval using the retained windows."""
        return count_ranges(self.windows.retained(self.committed()), requests)

    def leverage_reply(self, symbol: str) -> DataFrame:
        """Return the JSON ``reply`` with a symbol's current leverage, or no row if it has none."""
        leverage = self.leverage.live().filter(col("symbol") == symbol)
        return with_leverage_reply(leverage, "reply_symbol").select("reply")

    def count_reply(
        self, symbol: str, past_minutes: int, now_ms: int | None = None
    ) -> DataFrame:
        """Return the JSON ``reply`` with a symbol's recent quote count, or no row if it had none.

        The lookback period ends at ``now_ms``, which defaults to the wall-clock time.
        """
        if now_ms is None:
            now_ms = time.time_ns() // 1_000_000
        windows = self.windows.retained(self.committed()).filter(
            col("symbol") == symbol
        )
        return format_count_replies(
            count_past_minutes(windows, now_ms, past_minutes)
        ).select("reply")
