"""DuckDB reference query for the forecast's model-independent actual and baseline counts."""

from quoteloom.plans.inputs_sql import LOG_CTES

ACTUAL_AND_BASELINE_COUNTS = f"""
WITH {LOG_CTES},
marked AS (SELECT *, utc_day = max(utc_day) OVER () AS tested FROM quotes),
hours AS (SELECT epoch_ms(max(utc_day)) + 3600000 * unnest(range(24)) AS at_ms FROM quotes)
SELECT symbol, at_ms AS hour_start, count(*) FILTER (hour_start = at_ms) AS actual_count,
       count(*) FILTER (NOT tested AND (at_ms - hour_start) % 86400000 = 0)
           / (SELECT count(DISTINCT utc_day) - 1 FROM quotes) AS baseline_count
FROM marked, hours GROUP BY symbol, at_ms HAVING NOT bool_and(tested)
"""
