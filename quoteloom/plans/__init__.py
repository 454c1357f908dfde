"""Predefined pipelines that run on a directory of input tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write datasets
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching module.
"""
