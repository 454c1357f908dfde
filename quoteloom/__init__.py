"""Batch and streaming stock quote processing on Spark: ingest, enrich, route, count and query."""

__version__ = "0.1.0"
