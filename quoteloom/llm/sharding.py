"""Partition documents into size-bounded shards with extendible hashing, using Spark built-ins.

The method is from Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files"
(1979). Each shard holds the rows that share a hash prefix, and only oversized buckets are split on
the next bit. A row can therefore be located from its hash alone, and when the corpus grows, rows in
shards that are still within the size limit do not move.

A bucket ID is an integer made of a leading 1 bit followed by the hash prefix. The root is 1, and
the children of bucket ``n`` are ``2n`` and ``2n + 1``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.staging import staged, store
from quoteloom.operators.joins import fits_broadcast

MAX_SHARD_BYTES = 2**26

_KEY_BITS, _ROW_BITS = 36, 26
_ADDRESS_BITS = _KEY_BITS + _ROW_BITS
# Extra levels evaluated per pass, beyond the depth that uniformly distributed rows would need.
_LOOK_AHEAD = 4


@dataclass(frozen=True)
class Sharding:
    """Hash-partition rows by ``keys`` into shards of at most ``max_bytes`` of UTF-8 text.

    A row's address is the hash of its keys followed by a hash of its ID and text. Rows with equal
    keys therefore share a shard if they fit in one, and a hot key is split like any other bucket.
    Data that cannot be split (a single text over the limit, or duplicates of one row) gets its own
    shard, flagged ``oversized``.

    Null text counts as zero bytes, and null keys are hashed like any other value. Every row is
    assigned to a shard, including duplicates. Empty input produces no shards.
    """

    max_bytes: int = MAX_SHARD_BYTES
    keys: Sequence[str] = ("doc_id",)

    def directory(self, docs: DataFrame) -> DataFrame:
        """Return each non-empty shard's ``shard_id``, hash ``prefix``, ``depth`` and size."""
        row_sizes = docs.select(
            self._address().alias("address"), text_bytes().alias("bytes")
        )
        with staged(row_sizes, "addresses") as addresses:
            largest_bucket_bytes = addresses.agg(F.sum("bytes")).first()[0] or 0
            pending, depth, shards = addresses, 0, []
            while largest_bucket_bytes is not None:
                levels_needed = (largest_bucket_bytes // self.max_bytes).bit_length()
                max_depth = min(depth + levels_needed + _LOOK_AHEAD, _ADDRESS_BITS)
                buckets = store(self._buckets(pending, depth, max_depth), "buckets")
                shards.append(_find_leaf_buckets(buckets, depth))
                to_split = buckets.filter(col("splits") & (col("depth") == max_depth))
                largest_bucket_bytes = to_split.agg(F.max("shard_bytes")).first()[0]
                in_bucket = _bucket(col("address"), lit(max_depth)) == col("shard_id")
                pending, depth = (
                    addresses.join(to_split, in_bucket, "left_semi"),
                    max_depth + 1,
                )
        return store(
            reduce(DataFrame.unionByName, shards).select(
                "shard_id",
                substring(F.bin("shard_id"), 2, _ADDRESS_BITS).alias("prefix"),
                "depth",
                "shard_rows",
                "shard_bytes",
                (col("shard_bytes") > self.max_bytes).alias("oversized"),
            ),
            "directory",
        )

    def assign(self, docs: DataFrame, directory: DataFrame) -> DataFrame:
        """Add ``shard_id`` to ``docs``, using a directory built from the same rows.

        Each row's hash prefix is looked up at every depth in the directory. Other columns pass
        through unchanged.
        """
        depths = [
            row.depth for row in directory.select("depth").distinct().collect()
        ] or [0]
        prefixes = array(*(_bucket(col("address"), lit(depth)) for depth in depths))
        probes = explode(prefixes).alias("shard_id")
        shards = directory.select("shard_id")
        rows = docs.select(struct("*").alias("row"), self._address().alias("address"))
        if fits_broadcast(shards):
            sharded = rows.select("row", probes).join(broadcast(shards), "shard_id")
        else:
            candidates = rows.select("address").distinct().select("address", probes)
            sharded = rows.join(candidates.join(shards, "shard_id"), "address")
        row = col("row").withField("shard_id", col("shard_id"))
        return sharded.select(row.alias("row")).select("row.*")

    def write(self, docs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
        """Write ``shards/shard_id=N`` and then ``directory`` under a new path; read both back."""
        directory = self.directory(docs)
        sharded = self.assign(docs, directory)
        sharded.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
            f"{path}/shards"
        )
        directory.write.parquet(f"{path}/directory")
        spark = docs.sparkSession
        return (
            spark.read.schema(sharded.schema).parquet(f"{path}/shards"),
            spark.read.schema(directory.schema).parquet(f"{path}/directory"),
        )

    def _address(self) -> Column:
        """Return a row's hash address, which is its bucket ID at the maximum depth."""
        key_hash = shiftrightunsigned(xxhash64(*self.keys), 64 - _KEY_BITS)
        row_hash = shiftrightunsigned(xxhash64("text", "doc_id"), 64 - _ROW_BITS)
        return lit(2**_ADDRESS_BITS) + shiftleft(key_hash, _ROW_BITS) + row_hash

    def _buckets(
        self, addresses: DataFrame, min_depth: int, max_depth: int
    ) -> DataFrame:
        """Compute bucket sizes at ``max_depth`` and roll them up through ``min_depth``."""
        bucket_stats = addresses.groupBy(_bucket(col("address"), lit(max_depth))).agg(
            count("*").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.min("address").alias("low"),
            F.max("address").alias("high"),
        )
        should_split = (F.sum("bytes") > self.max_bytes) & (
            F.min("low") < F.max("high")
        )
        return (
            bucket_stats.withColumn(
                "depth", explode(sequence(lit(min_depth), lit(max_depth)))
            )
            .groupBy("depth", _bucket(col("low"), col("depth")).alias("shard_id"))
            .agg(
                F.sum("rows").alias("shard_rows"),
                F.sum("bytes").alias("shard_bytes"),
                should_split.alias("splits"),
            )
        )


def text_bytes() -> Column:
    """Return the size of ``text`` in bytes, treating null as zero."""
    return zeroifnull(octet_length("text")).cast("long")


def _bucket(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _ADDRESS_BITS - depth)


def _find_leaf_buckets(buckets: DataFrame, min_depth: int) -> DataFrame:
    """Return the unsplit buckets that are at ``min_depth`` or whose parent was split."""
    children = buckets.filter("splits").selectExpr(
        "explode(array(2 * shard_id, 2 * shard_id + 1)) AS shard_id"
    )
    reachable = (
        buckets.filter(col("depth") == min_depth).select("shard_id").union(children)
    )
    return buckets.filter("NOT splits").join(reachable, "shard_id", "left_semi")
