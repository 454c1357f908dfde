"""DuckDB reference queries for the audits."""

from quoteloom.plans.inputs_sql import LOG_CTES, utc_date_sql, window_start_sql

LOG_QUALITY_AUDIT = f"""
WITH records AS (
    SELECT 'quote' AS feed, seq, record_key, record_ms, symbol, trade_value AS amount FROM quote_log
    UNION ALL
    SELECT 'leverage', seq, record_key, record_ms, symbol, leverage FROM leverage_log
)
SELECT feed, {utc_date_sql("record_ms")} AS utc_day, count(*) AS row_count,
       min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) - count(record_key) AS no_key, count(*) - count(amount) AS no_amount,
       count(*) FILTER (record_key != symbol) AS key_mismatch,
       count(*) FILTER (NOT isfinite(amount)) AS not_finite,
       count(*) FILTER (isfinite(amount) AND amount <= 0) AS not_positive
FROM records GROUP BY ALL
"""

ROUTE_RECONCILIATION = f"""
WITH {LOG_CTES}
SELECT topic, utc_day, count(*) AS routed_quotes, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (NOT late) AS windowed_quotes, count(*) FILTER (late) AS late_quotes,
       count(DISTINCT (symbol, start_time)) FILTER (late) AS short_windows
FROM arrivals GROUP BY ALL
"""

ROUTE_RULE_AUDIT = f"""
WITH {LOG_CTES},
ranked AS (
    SELECT *, nullif(min(rule_no) OVER (PARTITION BY lower(upper(symbol))), rule_no) AS shadowed_by
    FROM route_rules
)
SELECT rule_no, r.topic, count(seq) AS matched_quotes, count(DISTINCT q.symbol) AS spelling_count,
       shadowed_by, count(seq) FILTER (shadowed_by IS NULL) AS routed_quotes
FROM ranked r LEFT JOIN quotes q ON lower(upper(q.symbol)) = lower(upper(r.symbol))
GROUP BY ALL
"""

SYMBOL_SPELLING_AUDIT = f"""
WITH {LOG_CTES},
spellings AS (
    SELECT *, translate(trim(symbol, ' ' || chr(9)), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_symbol
    FROM totals
)
SELECT symbol, plain_symbol, quote_count,
       first(symbol) OVER (PARTITION BY plain_symbol ORDER BY quote_count DESC, symbol)
           AS main_symbol,
       symbol IN (SELECT record_key FROM last_records WHERE leverage IS NOT NULL) AS has_leverage
FROM spellings QUALIFY count(*) OVER (PARTITION BY plain_symbol) > 1
"""

ENRICHMENT_DRIFT = f"""
WITH {LOG_CTES}
SELECT live.symbol,
       count(*) FILTER (live.leverage IS NOT DISTINCT FROM cold.leverage) AS same_quotes,
       count(*) FILTER (live.leverage != cold.leverage) AS changed_quotes,
       count(*) FILTER (live.leverage IS NULL AND cold.leverage IS NOT NULL) AS gained_quotes,
       count(*) FILTER (live.leverage IS NOT NULL AND cold.leverage IS NULL) AS lost_quotes
FROM traced live JOIN replayed cold USING (seq) GROUP BY ALL
"""

LEVERAGE_COVERAGE = f"""
WITH {LOG_CTES},
marked AS (SELECT *, symbol IN (SELECT record_key FROM leverage_log) AS known FROM traced)
SELECT symbol, utc_day, count(leverage) AS covered_quotes,
       count(leverage_seq) - count(leverage) AS deleted_quotes,
       count(*) FILTER (leverage_seq IS NULL AND known) AS early_quotes,
       count(*) FILTER (NOT known) AS unknown_quotes,
       max(leverage_age_ms) FILTER (leverage IS NOT NULL) AS max_age_ms
FROM marked GROUP BY ALL
"""

LOOKUP_MISS_REPORT = f"""
WITH {LOG_CTES},
seen AS (
    SELECT DISTINCT r.*, c.seq, c.leverage,
           r.symbol IN (SELECT record_key FROM leverage_log) AS known
    FROM leverage_lookups r
    ASOF LEFT JOIN changes c ON c.record_key = r.symbol AND c.record_ms <= r.requested_ms
)
SELECT symbol, count(*) AS request_count, count(seq) - count(leverage) AS deleted_misses,
       count(*) FILTER (seq IS NULL AND known) AS early_misses,
       count(*) FILTER (NOT known) AS unknown_misses,
       max(requested_ms) FILTER (leverage IS NULL) AS last_miss_ms
FROM seen GROUP BY symbol HAVING count(leverage) < count(*)
"""

TRADE_CLOCK_WINDOWS = f"""
WITH {LOG_CTES},
traded AS (
    SELECT symbol, {window_start_sql("trade_time")} AS start_time, count(*) AS trades
    FROM quotes WHERE trade_time IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, start_time, coalesce(quote_count, 0) AS publish_count,
       coalesce(trades, 0) AS trade_count
FROM windows FULL JOIN traded USING (symbol, start_time) WHERE publish_count != trade_count
"""

GRACE_PERIOD_SWEEP = f"""
WITH {LOG_CTES},
graces AS (
    SELECT unnest([0, 30000, 300000, 3600000, 21600000, 86370000, 172800000])::BIGINT AS grace_ms
)
SELECT grace_ms, count(seq) AS dropped_quotes,
       count(DISTINCT (symbol, start_time)) FILTER (seq IS NOT NULL) AS short_windows,
       count(DISTINCT symbol) AS symbol_count
FROM graces LEFT JOIN arrivals ON start_time + 30000 + grace_ms <= stream_time GROUP BY ALL
"""

STREAM_RESEND_FILTER = f"""
WITH {LOG_CTES}
SELECT seq, symbol, record_ms, trade_value, trade_time FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol, record_ms, trade_value, trade_time ORDER BY seq) = 1
"""
