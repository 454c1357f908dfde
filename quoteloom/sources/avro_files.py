"""Read and write datasets of Avro container files using the service's record schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.records import Record
from quoteloom.schemas import DOUBLE, LONG, STRING, build_schema
from quoteloom.sources.datasets import Snapshot

# The format's class ships with Spark, but its short name requires the optional Avro package.
_AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_AVRO_TO_SPARK_TYPES = {"string": STRING, "long": LONG, "double": DOUBLE}


def _open_avro_dataset(
    spark: SparkSession, path: str, record: Record, namespace: str | None
) -> Snapshot:
    schema = build_schema(
        **{field.name: _AVRO_TO_SPARK_TYPES[field.kind] for field in record.fields}
    )
    options = {"avroSchema": record.avro_schema(namespace)}
    return Snapshot(spark, path, schema, file_format=_AVRO_FORMAT, options=options)


def write_avro(
    df: DataFrame, path: str, record: Record, namespace: str | None = None
) -> None:
    """Replace the dataset at ``path`` with ``df``. Required fields must be non-null."""
    avro_df = df.select(
        *(col(field.column).alias(field.name) for field in record.fields)
    )
    _open_avro_dataset(df.sparkSession, path, record, namespace).replace(avro_df)


def read_avro(spark: SparkSession, path: str, record: Record) -> DataFrame:
    """Read a dataset with ``record`` as the reader schema. Missing optional fields are null."""
    avro_df = _open_avro_dataset(spark, path, record, None).read()
    return avro_df.select(
        *(col(field.name).alias(field.column) for field in record.fields)
    )
