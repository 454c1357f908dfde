"""DuckDB reference queries for the count plans."""

from quoteloom.plans.inputs_sql import LOG_CTES, window_start_sql

TOTAL_COUNTS = f"WITH {LOG_CTES} SELECT * FROM totals"

STREAM_TOTAL_COUNTS = TOTAL_COUNTS

WINDOW_COUNTS = f"WITH {LOG_CTES} SELECT * FROM windows"

STREAM_WINDOW_COUNTS = f"WITH {LOG_CTES} SELECT * FROM live_windows"

LATE_QUOTES = f"""
WITH {LOG_CTES} SELECT seq, symbol, record_ms, start_time, stream_time FROM arrivals WHERE late
"""

TOTAL_COUNT_CHANGELOG = f"""
WITH {LOG_CTES}
SELECT seq, symbol, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS quote_count FROM quotes
"""

WINDOW_COUNT_CHANGELOG = f"""
WITH {LOG_CTES}
SELECT seq, symbol, start_time, start_time + 30000 AS end_time,
       row_number() OVER (PARTITION BY symbol, start_time ORDER BY seq) AS quote_count
FROM arrivals WHERE NOT late
"""

WINDOW_ROLLUP = f"""
WITH {LOG_CTES},
periods AS (SELECT *, unnest([300000, 3600000, 86400000])::BIGINT AS width_ms FROM windows)
SELECT symbol, width_ms, {window_start_sql("start_time", "width_ms")} AS start_time,
       sum(quote_count)::BIGINT AS quote_count, count(*) AS active_windows,
       max(quote_count) AS peak_count
FROM periods GROUP BY 1, 2, 3
"""

TOTALS_COMPACTION = f"""
WITH {LOG_CTES}
SELECT symbol, max(seq) AS seq, arg_max(record_ms, seq) AS record_ms, count(*) AS quote_count
FROM quotes GROUP BY symbol
"""

COUNT_TABLES_MERGE = f"""
WITH {LOG_CTES},
loads AS (
    SELECT *, seq >= (SELECT min(seq) FROM quotes WHERE record_ms >= 1709683200000) AS is_second
    FROM quotes
)
SELECT symbol, start_time, count(*) FILTER (is_second IS NOT TRUE) AS old_count,
       count(*) AS quote_count, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS total_count
FROM loads GROUP BY symbol, start_time
"""

WINDOW_RETENTION = f"""
WITH {LOG_CTES} SELECT * FROM windows WHERE start_time > (SELECT max(record_ms) FROM quotes) - 86400000
"""
