"""Parquet-backed topics for running the service on encoded records without a broker."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.sources.files import Folder


class FolderTopics:
    """Encoded logs partitioned as ``batch=N/topic=NAME``. Supports a single producer."""

    _SCHEMA = schemas.build_schema(
        schemas.ENCODED_LOG, batch=schemas.LONG, topic=schemas.STRING
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.folder.create("records")

    def send(self, df: DataFrame, batch_id: int) -> None:
        """Publish a batch to all its topics in a single rename, unless already published."""
        target_dir = f"records/batch={batch_id}"
        staging_dir = f"staged/{uuid.uuid4().hex}"
        if not self.folder.exists(target_dir):
            writer = df.select(*schemas.ENCODED_LOG.names, "topic").write.partitionBy(
                "topic"
            )
            writer.parquet(f"{self.folder.path}/{staging_dir}")
            self.folder.move(staging_dir, target_dir)

    def read(self) -> DataFrame:
        """Read all published records, including their ``topic`` and ``batch`` columns."""
        return self.spark.read.schema(self._SCHEMA).parquet(
            f"{self.folder.path}/records"
        )

    def stream(self) -> DataFrame:
        """Read all published records as a streaming DataFrame."""
        return self.spark.readStream.schema(self._SCHEMA).parquet(
            f"{self.folder.path}/records"
        )
