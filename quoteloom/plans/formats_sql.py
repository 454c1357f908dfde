"""DuckDB reference query for the Avro round trip."""

AVRO_ROUNDTRIP = """
SELECT symbol, trade_value, trade_time, NULL::DOUBLE AS leverage
FROM quote_log WHERE symbol IS NOT NULL AND trade_value IS NOT NULL
"""
