"""Build small DataFrames and Parquet files from inline test data."""

import os
import uuid
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import schemas


def _make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_make_arrow_table(rows, schema), schema)


def quotes(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create quotes from (symbol, record_ms[, price]) tuples, assigning ``seq`` in input order."""
    numbered_rows = [(seq, *row, 1.0)[:4] for seq, row in enumerate(rows, 1)]
    return make_df(spark, numbered_rows, schemas.QUOTES)


def make_log_record(
    seq: int, key: str | None, record_ms: int, amount: float | None = 1.0
) -> tuple:
    """Create a quote or leverage log record whose payload symbol equals its key."""
    return seq, key, record_ms, key, amount


def write_parquet_file(path: str, rows: Iterable[tuple], schema: StructType) -> None:
    pq.write_table(_make_arrow_table(rows, schema), path)


def add_stream_file(folder: str, rows: Iterable[tuple], schema: StructType) -> None:
    """Add a file to a stream's input folder atomically, keeping it hidden until fully written."""
    os.makedirs(folder, exist_ok=True)
    name = f"{uuid.uuid4().hex}.parquet"
    write_parquet_file(f"{folder}/.{name}", rows, schema)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")
