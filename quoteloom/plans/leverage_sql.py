"""DuckDB reference queries for the leverage plans."""

from quoteloom.plans.inputs_sql import LOG_CTES, POST_CTES

LEVERAGE_LATEST = f"""
WITH {LOG_CTES}
SELECT record_key AS symbol, seq, record_ms, leverage FROM last_records WHERE leverage IS NOT NULL
"""

STREAM_LEVERAGE_TABLE = f"SELECT symbol, seq, leverage FROM ({LEVERAGE_LATEST})"

LEVERAGE_COMPACTION = f"""
WITH {LOG_CTES} SELECT record_key, seq, record_ms, symbol, leverage FROM last_records
"""

LEVERAGE_HISTORY = """
SELECT record_key AS symbol, record_ms AS valid_from,
       lead(record_ms) OVER (PARTITION BY record_key ORDER BY record_ms, seq) AS valid_to,
       seq, leverage
FROM leverage_log
QUALIFY leverage IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
"""

LEVERAGE_LOOKUP = f"""
WITH {LOG_CTES}
SELECT DISTINCT request_id, r.symbol, l.symbol AS reply_symbol, leverage
FROM leverage_lookups r JOIN last_records l ON l.record_key = r.symbol
WHERE leverage IS NOT NULL
"""

# Leverage service results. The JSON body is omitted because its number formatting is unspecified.
LEVERAGE_AT_REQUEST_TIME = f"""
WITH {POST_CTES}
SELECT DISTINCT request_id, r.symbol, post_id, leverage
FROM leverage_lookups r
ASOF JOIN posted_changes c ON c.symbol = r.symbol AND c.record_ms <= r.requested_ms
"""

LEVERAGE_TABLE_MERGE = f"""
WITH {LOG_CTES},
first_load AS (
    SELECT * FROM leverage_log WHERE record_ms < 1709834400000
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) = 1
)
SELECT record_key AS symbol, a.leverage AS old_leverage, b.leverage AS new_leverage,
       CASE WHEN a.leverage IS NULL THEN 'inserted' WHEN b.leverage IS NULL THEN 'deleted'
            WHEN a.seq = b.seq THEN 'kept' ELSE 'updated' END AS outcome
FROM last_records b LEFT JOIN first_load a USING (record_key)
WHERE a.leverage IS NOT NULL OR b.leverage IS NOT NULL
"""
