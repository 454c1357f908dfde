"""Price bars and price alerts on the quote stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.compaction import get_latest_per_key
from quoteloom.operators.prices import find_price_jumps
from quoteloom.operators.quotes import to_priced_quotes
from quoteloom.runtime import run_concurrently
from quoteloom.schemas import DOUBLE, LONG, STRING, build_schema
from quoteloom.sources.datasets import BatchLog
from quoteloom.streaming.runner import start
from quoteloom.tables.changelog import Changelog
from quoteloom.tables.prices import BarTable

_PRICE_SCHEMA = build_schema(seq=LONG, symbol=STRING, trade_value=DOUBLE)
_ALERT_SCHEMA = build_schema(_PRICE_SCHEMA, previous_value=DOUBLE)


def start_bars(
    quote_log: DataFrame, bars: BarTable, progress_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish the bars created or updated by each batch."""
    quotes = to_priced_quotes(quote_log).drop("trade_time")
    return start(quotes, bars.merge, [bars], progress_dir, every)


class PriceJumpMonitor:
    """Stores price jump alerts and each symbol's latest price, to detect jumps across batches."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        low_ratio: float = 0.9,
        high_ratio: float = 1.1,
    ):
        self.alerts = BatchLog(spark, f"{output_dir}/alerts", _ALERT_SCHEMA)
        self.last_prices = Changelog(
            spark, f"{output_dir}/last_prices", _PRICE_SCHEMA, ["symbol"]
        )
        self.ratios = (low_ratio, high_ratio)

    def check(self, prices: DataFrame, batch_id: int) -> None:
        """Write alerts for the price jumps in the next batch and update the latest prices."""
        # A stored price sorts first within its symbol, so it cannot trigger a duplicate alert.
        previous_prices = self.last_prices.read(
            batch_id - 1, wanted=prices.select("symbol")
        )
        combined_prices = prices.unionByName(previous_prices)
        run_concurrently(
            prices.sparkSession,
            lambda: self.alerts.append(
                find_price_jumps(combined_prices, *self.ratios), batch_id
            ),
            lambda: self.last_prices.publish(
                get_latest_per_key(prices, ["symbol"]), batch_id
            ),
        )


def start_jump_alerts(
    quote_log: DataFrame,
    monitor: PriceJumpMonitor,
    progress_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on jumps between a symbol's consecutive prices. Batches must arrive in offset order."""
    prices = to_priced_quotes(quote_log).select(*_PRICE_SCHEMA.names)
    sinks = [monitor.alerts, monitor.last_prices.updates]
    return start(prices, monitor.check, sinks, progress_dir, every)
