"""Versioned datasets with atomic writes and idempotent reruns.

Each write goes to its own directory and becomes visible once Spark's committer adds the
``_SUCCESS`` marker. Nothing is renamed or overwritten, so this also holds on object stores, and
in-flight reads are isolated from later writes. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from quoteloom.runtime import get_broadcast_threshold
from quoteloom.schemas import LONG, STRING, build_schema
from quoteloom.sources.files import Folder

# Parquet options for rows roughly in log order. Their timestamps and offsets rarely repeat, but
# compress well with delta encoding.
DELTA_ENCODING = {
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in ("seq", "record_ms", "trade_time")
    },
}


def compute_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint made of the row count and an order-independent checksum.

    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return "{}_{}".format(
        *df.agg(count("*"), F.sum(row_hash.cast("decimal(20)"))).first()
    )


class Dataset:
    """A versioned dataset. An instance only deletes directories that it wrote itself."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.options = options or {}
        self._own_writes: list[str] = []

    def discard_own_writes(self, keep: int) -> None:
        """Delete the directories written by this instance, except for the latest ``keep``."""
        while len(self._own_writes) > keep:
            self._remove_own(self._own_writes[0])

    def reserve_first_batch(self) -> None:
        """Reserve batch 0 for a non-streaming write, so that streaming starts at batch 1."""
        self.folder.create("_REBUILT")

    def first_streamed_batch(self) -> int:
        return int(self.folder.exists("_REBUILT"))

    def _remove_own(self, version: str) -> bool:
        if version not in self._own_writes:
            return False
        self.folder.remove(f"{version}/_SUCCESS")
        self.folder.remove(version)
        self._own_writes.remove(version)
        return True

    def _versions(self, parent: str) -> list[str]:
        """List all versions under ``parent``, including uncommitted ones, oldest first."""
        return [
            parent + name
            for name in self.folder.names(parent)
            if name.startswith("version=")
        ]

    def _is_complete(self, version: str) -> bool:
        return self.folder.exists(f"{version}/_SUCCESS")

    def _newest(self, parent: str = "") -> str | None:
        return next(filter(self._is_complete, reversed(self._versions(parent))), None)

    def _write(self, df: DataFrame, parent: str = "", suffix: str = "") -> None:
        used_ids = [
            int(v.rpartition("=")[2].partition("-")[0]) for v in self._versions(parent)
        ]
        version = f"version={max(used_ids, default=-1) + 1:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        (
            df.select(*self.schema.names)
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.partition_by)
            .save(f"{self.folder.path}/{parent}{version}")
        )
        self._own_writes.append(parent + version)

    def _read(self, subdirs: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder.path}/{subdir}" for subdir in subdirs]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) `{f.name}`" for f in schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        df = self.spark.read.load(
            paths,
            self.file_format,
            build_schema(schema, version=STRING),
            basePath=self.folder.path,
            **self.options,
        )
        return df.select(*schema.names)

    def _are_small(self, subdirs: Iterable[str]) -> bool:
        threshold = get_broadcast_threshold(self.spark)
        return all(
            size <= threshold for size in accumulate(map(self.folder.size, subdirs))
        )


class Snapshot(Dataset):
    """A dataset that is fully replaced on every write."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new snapshot and return it, read back from storage."""
        self._write(df)
        return self.read()

    def replace_if_changed(self, df: DataFrame) -> DataFrame:
        """Like ``replace``, but skip the write if the data is unchanged.

        This avoids a duplicate copy, which readers that are not version-aware would also load. If
        a previous snapshot exists and differs from ``df``, then ``df`` is computed twice.
        """
        current_df = self.read()
        if self._newest() and compute_fingerprint(current_df) == compute_fingerprint(
            df.select(current_df.columns)
        ):
            return current_df
        return self.replace(df)

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        return self._read(filter(None, [self._newest()]), self.schema)


class PartitionedTable(Dataset):
    """A dataset with dynamic partition overwrite: a write replaces only its own partitions."""

    def replace_partitions(self, df: DataFrame) -> None:
        """Write ``df``, rebalanced into few files per partition. Large ones are still split."""
        self._write(df.hint("rebalance", *self.partition_by))

    def read(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        latest_paths = {
            partition: f"{version}/{partition}"
            for version in filter(self._is_complete, self._versions(""))
            for partition in self.folder.names(version)
            if partition.startswith(f"{self.partition_by[0]}=")
        }
        return self._read(latest_paths.values(), self.schema)


class BatchLog(Dataset):
    """An append-only dataset of batches. Appends are idempotent by batch ID."""

    def _ids(self, after: int | None, through: int | None) -> list[int]:
        names = [name for name in self.folder.names() if name.startswith("batch=")]
        return [
            batch_id
            for batch_id in sorted(int(name.removeprefix("batch=")) for name in names)
            if (after is None or batch_id > after)
            and (through is None or batch_id <= through)
        ]

    def _folders(self, after: int | None, through: int | None) -> list[str]:
        versions = (
            self._newest(f"batch={batch_id}/") for batch_id in self._ids(after, through)
        )
        return list(filter(None, versions))

    def has(self, batch_id: int) -> bool:
        return self._newest(f"batch={batch_id}/") is not None

    def last_batch(self, through: int | None = None) -> int:
        """Return the highest committed batch ID not above ``through``, or -1 if there is none."""
        if through is not None and self.has(through):
            return through
        return next(filter(self.has, reversed(self._ids(None, through))), -1)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write ``df`` as ``batch_id`` (default: the next ID) unless it is already committed."""
        if batch_id is None:
            batch_id = self.last_batch() + 1
        if not self.has(batch_id):
            self.rewrite(df, batch_id)

    def rewrite(self, df: DataFrame, batch_id: int) -> None:
        """Replace the contents of a batch with ``df``."""
        self._write(df, f"batch={batch_id}/")

    def read_batches(
        self, after: int | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the committed batches in ``(after, through]``, including the ``batch`` column."""
        return self._read(
            self._folders(after, through), build_schema(self.schema, batch=LONG)
        )

    def read(self, after: int | None = None, through: int | None = None) -> DataFrame:
        """Read the committed batches in ``(after, through]``."""
        return self.read_batches(after, through).drop("batch")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return one batch, or an empty DataFrame if it is not committed."""
        return self.read(batch_id - 1, batch_id)

    def free_before(self, batch_id: int) -> list[str]:
        """Delete this instance's writes that precede the batch's latest version.

        Return the paths of older versions written by other runs. To keep listings short, an empty
        batch directory is deleted along with its first write, which created it.
        """
        stale_versions = [
            v for n in self._ids(None, batch_id) for v in self._versions(f"batch={n}/")
        ]
        stale_versions.remove(self._newest(f"batch={batch_id}/"))
        skipped_paths = []
        for version in stale_versions:
            batch_dir = version.partition("/")[0]
            if not self._remove_own(version):
                skipped_paths.append(f"{self.folder.path}/{version}")
            elif "version=00000000" in version and not self.folder.names(batch_dir):
                self.folder.remove(batch_dir)
        return skipped_paths

    def is_small(self, after: int | None = None, through: int | None = None) -> bool:
        """Return whether the batch files in ``(after, through]`` fit the broadcast threshold."""
        return self._are_small(self._folders(after, through))
