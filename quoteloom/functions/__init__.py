"""Column expressions for times, prices, symbols, posted JSON and Avro records."""
