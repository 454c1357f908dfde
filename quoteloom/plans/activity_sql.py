"""DuckDB reference queries for the activity pipelines."""

from quoteloom.plans.inputs_sql import LOG_CTES, window_start_sql

TRAILING_COUNT_SERIES = f"""
WITH {LOG_CTES}
SELECT symbol, start_time, quote_count,
       (sum(quote_count) OVER (
           PARTITION BY symbol ORDER BY start_time RANGE 18000000 PRECEDING
       ))::BIGINT AS trailing_count
FROM windows
"""

COUNT_BURSTS = f"""
WITH {LOG_CTES}
SELECT symbol, start_time, quote_count,
       coalesce(sum(quote_count) OVER (
           PARTITION BY symbol ORDER BY start_time RANGE BETWEEN 3600000 PRECEDING AND 1 PRECEDING
       ), 0)::BIGINT AS previous_count
FROM windows QUALIFY quote_count >= 10 AND 12 * quote_count > previous_count
"""

SMOOTHED_QUOTE_RATE = f"""
WITH {LOG_CTES}
SELECT w.symbol, w.start_time, w.quote_count,
       sum(0.1 * past.quote_count * pow(0.9, (w.start_time - past.start_time) / 30000))
           AS smoothed_count
FROM windows w JOIN windows past ON past.symbol = w.symbol AND past.start_time <= w.start_time
GROUP BY ALL
"""

TOP_SYMBOLS_PER_HOUR = f"""
WITH {LOG_CTES}, hours AS (SELECT hour_start, symbol, count(*) AS quote_count FROM quotes GROUP BY ALL)
SELECT hour_start,
       (row_number() OVER (
           PARTITION BY hour_start ORDER BY quote_count DESC, symbol))::INT AS place,
       symbol, quote_count,
       quote_count / sum(quote_count) OVER (PARTITION BY hour_start) AS quote_share
FROM hours QUALIFY place <= 10
"""

FEED_OUTAGES = f"""
WITH {LOG_CTES},
busy AS (SELECT {window_start_sql("record_ms", 60_000)} AS minute_ms, count(*) AS n FROM quotes GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(minute_ms), max(minute_ms), 60000)) AS minute_ms FROM busy
),
weak AS (
    SELECT minute_ms, coalesce(n, 0) AS own,
           sum(n) OVER (ORDER BY minute_ms ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS history
    FROM calendar LEFT JOIN busy USING (minute_ms)
    QUALIFY history >= 60 AND history > 300 * own
),
runs AS (SELECT *, minute_ms - 60000 * row_number() OVER (ORDER BY minute_ms) AS run FROM weak)
SELECT min(minute_ms) AS start_time, max(minute_ms) + 60000 AS end_time,
       sum(own)::BIGINT AS quote_count
FROM runs GROUP BY run HAVING count(*) >= 5
"""

STREAM_QUOTE_SESSIONS = f"""
WITH {LOG_CTES},
pauses AS (
    SELECT *, record_ms - lag(record_ms) OVER (PARTITION BY symbol ORDER BY record_ms) AS pause
    FROM quotes
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY symbol ORDER BY record_ms) AS run
    FROM pauses
)
SELECT symbol, min(record_ms) AS first_ms, max(record_ms) AS last_ms, count(*) AS quote_count
FROM numbered GROUP BY symbol, run
"""

# Exact results used to validate the approximate aggregations.
EXACT_ACTIVE_SYMBOLS = f"""
WITH {LOG_CTES}, periods AS (SELECT *, unnest([3600000, 86400000]) AS width_ms FROM quotes)
SELECT topic, width_ms, {window_start_sql("record_ms", "width_ms")}, count(*), count(DISTINCT symbol)
FROM periods GROUP BY ALL ORDER BY ALL
"""

EXACT_HEAVY_SYMBOLS = f"""
WITH {LOG_CTES}
SELECT symbol, count(*) AS n FROM quotes WHERE topic = 'all-other-stocks-topic'
GROUP BY symbol QUALIFY 200 * n >= sum(n) OVER ()
"""

SORTED_DELAYS = f"""
WITH {LOG_CTES}
SELECT topic, hour_start, count(*), list_sort(list(record_ms - trade_time))
FROM quotes WHERE trade_time IS NOT NULL GROUP BY ALL ORDER BY 1, 2
"""
