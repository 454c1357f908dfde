"""Readers for input tables and streams that always apply the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteloom.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``INPUT_TABLES``."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but raise on missing or mistyped columns instead of reading nulls."""
    dtypes = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} is {dtypes.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in INPUT_TABLES[name]
        if dtypes.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{name} does not match its declared schema: {'; '.join(mismatches)}"
        )
    return read_table(spark, data_dir, name)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories.

    By default a micro-batch reads all new files, so files that arrive together can be in any order.
    With ``max_batch_bytes`` it reads the oldest files within the limit, and always at least one.
    Use the limit with producers that write files sequentially in log order.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return spark.readStream.load(
        path, "parquet", schema, recursiveFileLookup=True, **options
    )
