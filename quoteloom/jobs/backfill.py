"""Backfill the service's five outputs from the historical quote and leverage logs."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.operators.columns import aggregate
from quoteloom.operators.lateness import mark_late
from quoteloom.operators.leverage import with_leverage_asof
from quoteloom.operators.quotes import to_quotes, find_invalid_records
from quoteloom.operators.routing import route
from quoteloom.runtime import cached, run_concurrently
from quoteloom.settings import Settings
from quoteloom.sources.datasets import Snapshot
from quoteloom.tables.outputs import Outputs


def write_routed_history(
    quote_log: DataFrame,
    leverage_log: DataFrame,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """As-of join quotes to leverage, write them partitioned by topic, and return them."""
    spark = quote_log.sparkSession
    routed = Snapshot(spark, f"{output_dir}/routed", schemas.ROUTED_QUOTES, ["topic"])
    quarantine = Snapshot(spark, f"{output_dir}/quarantine", schemas.REJECTED_QUOTES)

    def write_quotes() -> DataFrame:
        enriched = with_leverage_asof(to_quotes(quote_log), leverage_log)
        return routed.replace_if_changed(
            route(enriched, settings.routes, settings.default_topic)
        )

    def write_quarantine() -> None:
        quarantine.replace_if_changed(find_invalid_records(quote_log))

    return run_concurrently(spark, write_quotes, write_quarantine)[0]


class Backfill:
    """Rebuilds the service's ``Outputs`` to match a streaming run with no lag.

    The outputs can be queried like streaming outputs, and a stream with a new progress directory
    resumes from records the backfill did not cover. A rerun replaces all outputs atomically.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, settings: Settings = Settings()
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.settings = settings

    def run(self, quote_log: DataFrame, leverage_log: DataFrame) -> Outputs:
        """Write the five outputs, the leverage table and the quarantine."""
        quotes = to_quotes(quote_log)
        with Outputs.rebuilt(self.spark, self.output_dir, self.settings) as outputs:
            run_concurrently(
                self.spark,
                lambda: self._count_and_route(quotes, leverage_log, outputs),
                lambda: outputs.leverage.merge(leverage_log, 0),
                lambda: outputs.quarantine.append(find_invalid_records(quote_log), 0),
            )
        return outputs

    def _count_and_route(
        self, quotes: DataFrame, leverage_log: DataFrame, outputs: Outputs
    ) -> None:
        """Write counts before routing, so the total quote count can size the as-of join."""
        self._write_counts(quotes, outputs)
        quote_count = (
            outputs.totals.read().selectExpr("sum(quote_count)").first()[0] or 0
        )
        outputs.route(with_leverage_asof(quotes, leverage_log, quote_count), 0)

    def _write_counts(self, quotes: DataFrame, outputs: Outputs) -> None:
        """Write both count tables from one aggregation. Counts do not need the leverage join."""
        width_ms = self.settings.width_ms
        arrivals = quotes.select("seq", "symbol", "record_ms")
        with_late_flag = mark_late(arrivals, width_ms, self.settings.grace_ms)
        counts = aggregate(
            with_late_flag.groupBy("symbol", "start_time"),
            end_time=f"start_time + {width_ms}",
            quote_count="count_if(NOT late)",
            arrivals="count(*)",
        )
        with cached(counts):
            outputs.windows.publish(counts.filter("quote_count > 0"), 0)
            totals = aggregate(counts.groupBy("symbol"), quote_count="sum(arrivals)")
            outputs.totals.publish(totals, 0)

    def summary(self) -> DataFrame:
        """Return per-symbol counts from each backfilled output for reconciliation."""
        outputs = Outputs(self.spark, self.output_dir, self.settings)
        quotes, totals, windows = (log.read_batch(0) for log in outputs.sinks)
        routed_counts = aggregate(
            quotes.groupBy("symbol", "topic"),
            routed_quotes="count(*)",
            leveraged_quotes="count(leverage)",
        )
        windowed_counts = aggregate(
            windows.groupBy("symbol"),
            windowed_quotes="sum(quote_count)",
            active_windows="count(*)",
        )
        return (
            routed_counts.join(
                totals.withColumnRenamed("quote_count", "total_count"), "symbol", "left"
            )
            .join(windowed_counts, "symbol", "left")
            .fillna(0, ["windowed_quotes", "active_windows"])
        )
