"""DuckDB reference queries for the ingestion plans."""

from quoteloom.plans.inputs_sql import POST_CTES, window_start_sql

QUOTE_INGEST = f"WITH {POST_CTES} SELECT * FROM posted_quotes"

LEVERAGE_INGEST = f"WITH {POST_CTES} SELECT * FROM posted_leverage"

INGEST_REJECTS = f"""
WITH {POST_CTES} SELECT feed, post_id, reason, body FROM checked_posts WHERE reason IS NOT NULL
"""

STREAM_POST_INGEST = f"""
WITH {POST_CTES}
SELECT feed, {window_start_sql("received_ms", 3_600_000)} AS hour_start,
       count(*) - count(reason) AS accepted_posts, count(reason) AS rejected_posts,
       count(DISTINCT symbol) FILTER (reason IS NULL) AS symbol_count
FROM checked_posts GROUP BY ALL
"""

QUOTE_SCAN = "SELECT * FROM quote_log"

LEVERAGE_SCAN = "SELECT *, leverage IS NULL AS is_delete FROM leverage_log"
