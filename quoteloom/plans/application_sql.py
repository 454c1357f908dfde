"""DuckDB reference queries for the end-to-end pipelines."""

from quoteloom.plans.activity_sql import STREAM_QUOTE_SESSIONS
from quoteloom.plans.audits_sql import STREAM_RESEND_FILTER
from quoteloom.plans.counts_sql import (
    STREAM_WINDOW_COUNTS,
    TOTAL_COUNTS,
    WINDOW_RETENTION,
)
from quoteloom.plans.inputs_sql import LOG_CTES, POST_CTES, window_start_sql, topic_sql
from quoteloom.plans.intervals_sql import STREAM_INTERVAL_COUNT
from quoteloom.plans.leverage_sql import LEVERAGE_LOOKUP
from quoteloom.plans.prices_sql import STREAM_PRICE_BARS

QUOTE_BACKFILL_JOB = f"""
WITH {LOG_CTES}
SELECT t.symbol, t.topic, count(*) AS routed_quotes, count(leverage) AS leveraged_quotes,
       count(*) AS total_count, count(*) FILTER (NOT late) AS windowed_quotes,
       count(DISTINCT t.start_time) FILTER (NOT late) AS active_windows
FROM traced t JOIN arrivals USING (seq) GROUP BY ALL
"""

QUOTE_STREAM_JOB = f"""
WITH {LOG_CTES}
SELECT topic, symbol, seq, trade_value, trade_time, leverage FROM replayed
UNION ALL BY NAME
SELECT 'count-window-by-symbol-topic' AS topic, * FROM live_windows
UNION ALL BY NAME
SELECT 'count-total-by-symbol-topic' AS topic, * FROM totals
"""

QUOTE_STREAM_RESUME = f"""
WITH {LOG_CTES},
first_run AS (
    SELECT * FROM leverage_log WHERE record_ms < 1709683200000
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1
)
SELECT q.seq, q.symbol, if(q.record_ms < 1709683200000, 1, 2) AS run_no,
       if(run_no = 1, f.leverage, q.leverage) AS leverage, topic,
       count(*) OVER (PARTITION BY q.symbol) AS total_count
FROM replayed q LEFT JOIN first_run f ON f.record_key = q.symbol
"""

LIVE_POSTS_JOB = f"""
WITH {POST_CTES}
SELECT q.post_id, q.symbol, trade_value, trade_time, leverage, {topic_sql("q.symbol")} AS topic,
       count(*) OVER (PARTITION BY q.symbol) AS total_count,
       count(*) OVER (PARTITION BY q.symbol, {window_start_sql("q.record_ms")}) AS window_count
FROM posted_quotes q
ASOF LEFT JOIN posted_changes c ON c.symbol = q.symbol AND c.record_ms <= q.record_ms
"""


def _pre_handover_sql(table_name: str) -> str:
    handover_offset_sql = (
        f"SELECT min(seq) FROM main.{table_name} WHERE record_ms >= 1709812800000"
    )
    return f"FROM main.{table_name} WHERE (seq >= ({handover_offset_sql})) IS NOT TRUE"


_SERVED_RESULTS = f"""
SELECT 'total' AS kind, symbol, NULL::BIGINT AS item, quote_count, NULL::DOUBLE AS leverage
FROM ({TOTAL_COUNTS})
UNION ALL SELECT 'window', symbol, start_time, quote_count, NULL FROM ({STREAM_WINDOW_COUNTS})
UNION ALL SELECT 'interval', symbol, request_id, quote_count, NULL FROM ({STREAM_INTERVAL_COUNT})
UNION ALL SELECT 'lookup', symbol, request_id, NULL, leverage FROM ({LEVERAGE_LOOKUP})
"""

BACKFILL_HANDOVER_JOB = f"""
SELECT 1 AS stage, * FROM (
    WITH quote_log AS ({_pre_handover_sql("quote_log")}), leverage_log AS ({_pre_handover_sql("leverage_log")})
    {_SERVED_RESULTS}
    UNION ALL FROM (WITH {LOG_CTES} SELECT topic, symbol, seq, NULL, leverage FROM traced))
UNION ALL
SELECT 2, * FROM (
    {_SERVED_RESULTS}
    UNION ALL FROM (
        WITH {LOG_CTES} SELECT topic, symbol, seq, NULL, leverage
        FROM replayed ANTI JOIN ({_pre_handover_sql("quote_log")}) USING (seq)))
"""

STREAM_MAINTENANCE_JOB = f"""
SELECT store, symbol, count(*) AS stored_rows, sum(quote_count)::BIGINT AS quote_count FROM (
    SELECT 'totals' AS store, symbol, quote_count FROM ({TOTAL_COUNTS})
    UNION ALL SELECT 'windows', symbol, quote_count FROM ({WINDOW_RETENTION})
    UNION ALL SELECT 'bars', symbol, quote_count FROM ({STREAM_PRICE_BARS})
    UNION ALL SELECT 'sessions', symbol, quote_count FROM ({STREAM_QUOTE_SESSIONS})
    UNION ALL SELECT 'first_arrivals', symbol, 1 FROM ({STREAM_RESEND_FILTER}))
GROUP BY ALL
"""
