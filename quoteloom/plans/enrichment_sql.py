"""DuckDB reference queries for the enrichment and routing plans."""

from quoteloom.plans.inputs_sql import LOG_CTES

_QUOTE_COLUMNS = "seq, symbol, trade_value, trade_time"

QUOTE_PROJECTION = (
    f"WITH {LOG_CTES} SELECT {_QUOTE_COLUMNS}, NULL::DOUBLE AS leverage FROM quotes"
)

ENRICH_LATEST = f"WITH {LOG_CTES} SELECT {_QUOTE_COLUMNS}, leverage FROM replayed"

STREAM_ENRICH_LATEST = ENRICH_LATEST

ENRICH_ASOF = f"""
WITH {LOG_CTES}
SELECT seq, symbol, record_ms, trade_value, leverage, leverage_seq, leverage_age_ms FROM traced
"""

STREAM_ENRICH_ASOF = f"WITH {LOG_CTES} SELECT {_QUOTE_COLUMNS}, leverage FROM traced"

QUOTE_ROUTING = f"WITH {LOG_CTES} SELECT {_QUOTE_COLUMNS}, leverage, topic FROM traced"

ROUTED_SINKS = QUOTE_ROUTING

RULE_ROUTING = f"""
WITH {LOG_CTES}
SELECT seq, q.symbol, trade_value, rule_no, coalesce(r.topic, 'all-other-stocks-topic') AS topic
FROM quotes q LEFT JOIN route_rules r ON lower(upper(r.symbol)) = lower(upper(q.symbol))
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY rule_no) = 1
"""
