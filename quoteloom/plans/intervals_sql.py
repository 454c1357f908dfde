"""DuckDB reference queries for the interval plans."""

from quoteloom.functions.times import FOUR_DIGIT_YEARS_MS
from quoteloom.plans.inputs_sql import LOG_CTES

_RANGE_CTES = """
ranges AS (
    SELECT DISTINCT * FROM interval_requests WHERE symbol IS NOT NULL AND start_ms <= end_ms
),
hits AS (
    SELECT * FROM ranges JOIN windows USING (symbol) WHERE start_time BETWEEN start_ms AND end_ms
)"""


def _replies_sql(counts_sql: str) -> str:
    def format_iso(millis: str) -> str:
        min_ms, max_ms = FOUR_DIGIT_YEARS_MS
        timestamp = (
            f"epoch_ms(if({millis} BETWEEN {min_ms} AND {max_ms}, {millis}, NULL))"
        )
        return f"""printf(if(year({timestamp}) < 0, '%05d', '%04d'), year({timestamp}))
            || replace(strftime({timestamp}, '-%m-%dT%H:%M:%S.%gZ'), '.000', '')"""

    return f"""
    SELECT request_id, symbol, quote_count, {format_iso("start_time")} AS start_iso,
           {format_iso("end_time")} AS end_iso,
           json_object('symbol', symbol, 'count', quote_count, 'start', start_iso,
                       'end', end_iso)::VARCHAR AS reply
    FROM ({counts_sql})
    """


WINDOW_RANGE_FETCH = f"""
WITH {LOG_CTES}, {_RANGE_CTES} SELECT request_id, symbol, start_time, end_time, quote_count FROM hits
"""

INTERVAL_COUNT = f"""
WITH {LOG_CTES}, {_RANGE_CTES}
SELECT request_id, symbol, start_ms AS start_time, end_ms AS end_time,
       sum(quote_count)::BIGINT AS quote_count
FROM hits GROUP BY 1, 2, 3, 4
"""

INTERVAL_REPORT = _replies_sql(INTERVAL_COUNT)

STREAM_INTERVAL_COUNT = f"""
WITH {LOG_CTES}, {_RANGE_CTES}
SELECT request_id, symbol, start_ms AS start_time, end_ms AS end_time,
       sum(quote_count)::BIGINT AS quote_count
FROM hits WHERE hits.start_time > (SELECT max(record_ms) FROM quotes) - 86400000
GROUP BY 1, 2, 3, 4
"""

INTERVAL_EDGE_ERROR = f"""
WITH {LOG_CTES}, {_RANGE_CTES},
compared AS (
    SELECT request_id, symbol, start_time BETWEEN start_ms AND end_ms AS answered,
           record_ms BETWEEN start_ms AND end_ms AS inside
    FROM ranges LEFT JOIN quotes USING (symbol)
)
SELECT request_id, symbol, count(*) FILTER (answered) AS answered_count,
       count(*) FILTER (inside) AS true_count,
       count(*) FILTER (inside AND NOT answered) AS missed_quotes,
       count(*) FILTER (answered AND NOT inside) AS extra_quotes
FROM compared GROUP BY ALL
"""

TRAILING_COUNT = f"""
WITH {LOG_CTES}, clocked AS (SELECT *, max(record_ms) OVER () AS now_ms FROM quotes)
SELECT symbol, now_ms - 18000000 AS start_time, now_ms AS end_time, count(*) AS quote_count
FROM clocked WHERE clocked.start_time >= now_ms - 18000000 GROUP BY symbol, now_ms
"""

COUNT_SERVICE_JOB = _replies_sql(f"""
WITH {LOG_CTES},
requests AS (
    SELECT DISTINCT *, requested_ms - past_minutes::BIGINT * 60000 AS start_ms
    FROM count_requests WHERE past_minutes >= 0
)
SELECT request_id, symbol, start_ms AS start_time, requested_ms AS end_time, count(*) AS quote_count
FROM requests JOIN quotes q USING (symbol)
WHERE record_ms <= requested_ms AND q.start_time >= start_ms
  AND q.start_time > requested_ms - 86400000
GROUP BY 1, 2, 3, 4
""")
