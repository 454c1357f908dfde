"""Shared DuckDB CTEs that define the service's semantics over the input tables.

They favor clarity and correctness over speed, so full-table windows and range joins are acceptable.
"""


def window_start_sql(millis: str, width_ms: int | str = 30_000) -> str:
    """Return SQL for the start of the epoch-aligned window containing ``millis``."""
    return f"({millis} - ({millis} % {width_ms} + {width_ms}) % {width_ms})"


def utc_date_sql(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({window_start_sql(millis, 86_400_000)} // 86400000)::INT)"


def topic_sql(symbol: str) -> str:
    """Return SQL that maps a symbol to its output topic."""
    return f"""CASE upper({symbol}) WHEN 'APPL' THEN 'appl-stocks-topic'
        WHEN 'GOOGL' THEN 'googl-stocks-topic' ELSE 'all-other-stocks-topic' END"""


LOG_CTES = f"""
quotes AS (
    SELECT seq, record_key AS symbol, record_ms, trade_value, trade_time,
           {window_start_sql("record_ms")} AS start_time, {window_start_sql("record_ms", 3_600_000)} AS hour_start,
           {utc_date_sql("record_ms")} AS utc_day, {topic_sql("record_key")} AS topic
    FROM quote_log WHERE record_key IS NOT NULL AND trade_value IS NOT NULL
),
priced AS (SELECT * FROM quotes WHERE isfinite(trade_value) AND trade_value > 0),
arrivals AS (
    SELECT *, coalesce(start_time <= stream_time - 86400000, false) AS late
    FROM (
        SELECT *, max(record_ms) OVER (
            ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
        FROM quotes)
),
totals AS (SELECT symbol, count(*) AS quote_count FROM quotes GROUP BY ALL),
windows AS (
    SELECT symbol, start_time, start_time + 30000 AS end_time, count(*) AS quote_count
    FROM quotes GROUP BY ALL
),
live_windows AS (
    SELECT symbol, start_time, start_time + 30000 AS end_time, count(*) AS quote_count
    FROM arrivals WHERE NOT late GROUP BY ALL
),
last_records AS (
    SELECT * FROM leverage_log
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1
),
changes AS (
    SELECT * FROM leverage_log
    QUALIFY row_number() OVER (PARTITION BY record_key, record_ms ORDER BY seq DESC) = 1
),
replayed AS (
    SELECT q.*, l.leverage FROM quotes q LEFT JOIN last_records l ON l.record_key = q.symbol
),
traced AS (
    SELECT q.*, c.leverage, c.seq AS leverage_seq, q.record_ms - c.record_ms AS leverage_age_ms
    FROM quotes q ASOF LEFT JOIN changes c ON c.record_key = q.symbol AND c.record_ms <= q.record_ms
)"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them separately.
POST_CTES = r"""
posts AS (
    SELECT *, coalesce(
        try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
        false) AS well_formed
    FROM (SELECT 'quote' AS feed, * FROM quote_posts UNION SELECT 'leverage', * FROM leverage_posts)
),
post_fields AS (
    SELECT feed, post_id, f.key AS name, f.type AS kind, f.value ->> '$' AS content
    FROM posts, json_each(CASE WHEN well_formed THEN body ELSE '{}' END) f
    QUALIFY row_number() OVER (PARTITION BY feed, post_id, f.key ORDER BY f.id DESC) = 1
),
post_texts AS (
    SELECT feed, post_id,
           max(content) FILTER (name = 'symbol' AND kind = 'VARCHAR') AS symbol,
           CASE feed WHEN 'quote' THEN max(content) FILTER (name = 'tradeValue')
               ELSE coalesce(max(content) FILTER (name = 'leverage'),
                             max(content) FILTER (name = 'leveragePrice')) END AS amount_text,
           max(content) FILTER (name = 'isoDateTime' AND feed = 'quote') AS time_text
    FROM post_fields GROUP BY feed, post_id
),
checked_posts AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
               THEN try_cast(amount_text AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(time_text,
                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
               THEN epoch_us(date_trunc('millisecond', try_cast(time_text AS TIMESTAMPTZ))) // 1000
               END AS trade_time,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN amount_text IS NULL THEN 'no_value'
                WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_value'
                WHEN time_text IS NOT NULL AND trade_time IS NULL THEN 'bad_time' END AS reason
    FROM posts LEFT JOIN post_texts USING (feed, post_id)
),
posted_quotes AS (
    SELECT post_id, symbol AS record_key, received_ms AS record_ms, symbol,
           amount AS trade_value, trade_time
    FROM checked_posts WHERE feed = 'quote' AND reason IS NULL
),
posted_leverage AS (
    SELECT post_id, symbol AS record_key, received_ms AS record_ms, symbol, amount AS leverage
    FROM checked_posts WHERE feed = 'leverage' AND reason IS NULL
),
posted_changes AS (
    SELECT * FROM posted_leverage
    QUALIFY row_number() OVER (PARTITION BY symbol, record_ms ORDER BY post_id DESC) = 1
)"""
