"""DuckDB SQL reference queries for the non-iterative price jobs."""

from quoteloom.plans.inputs_sql import LOG_CTES

_OHLC_AGGREGATES = """
first(trade_value ORDER BY record_ms, seq) AS open_value, max(trade_value) AS high_value,
min(trade_value) AS low_value, last(trade_value ORDER BY record_ms, seq) AS close_value"""

STREAM_PRICE_BARS = f"""
WITH {LOG_CTES} SELECT symbol, start_time, {_OHLC_AGGREGATES}, count(*) AS quote_count FROM priced GROUP BY ALL
"""

DAILY_SYMBOL_SUMMARY = f"""
WITH {LOG_CTES}
SELECT symbol, utc_day, topic, count(*) AS quote_count, {_OHLC_AGGREGATES},
       last(leverage ORDER BY record_ms, seq) AS close_leverage
FROM traced WHERE isfinite(trade_value) AND trade_value > 0 GROUP BY ALL
"""

STREAM_PRICE_JUMPS = f"""
WITH {LOG_CTES}
SELECT seq, symbol, trade_value,
       lag(trade_value) OVER (PARTITION BY symbol ORDER BY seq) AS previous_value
FROM priced QUALIFY trade_value / previous_value NOT BETWEEN 0.9::DOUBLE AND 1.1::DOUBLE
"""

# Exact values used to validate the approximate price bands.
SORTED_PRICES = f"""
WITH {LOG_CTES}
SELECT symbol, count(*), list_sort(list(trade_value)) FROM priced GROUP BY ALL ORDER BY 1
"""
