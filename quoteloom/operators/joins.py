"""Equi-joins between a large, skewed fact table and a lookup table with few rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    rand,
    sequence,
    xxhash64,
)

from quoteloom.operators.slices import (
    key_hash,
    choose_slice_count,
    compute_split_points,
    with_slice,
)
from quoteloom.runtime import get_broadcast_threshold

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_FIELD_BYTES = 8
_HASH_ROW_BYTES = 2 * _FIELD_BYTES
# Spark's hard limit on broadcast rows, regardless of the size threshold.
_MAX_BROADCAST_ROWS = 512_000_000
# Salted keys are hash-partitioned, so each must be a small fraction of a task to balance the load.
_SALTS_PER_TASK = 16
_MAX_KEY_SAMPLES = 2**19
# Each key sets four bits in one 64-bit Bloom filter word, selected by the low bits of its hash.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))" for n in range(4)
)
_BLOOM_WORD_ROW_BYTES = 3 * _FIELD_BYTES
_MAX_KEYS_PER_WORD = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a DataFrame of scalar columns and return whether it fits the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    if threshold < 0:
        return False
    row_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    row_count: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each key of ``facts`` in proportion to its row count.

    Only the ``lookup`` rows of split keys are replicated, once per slice of their key. The salt is
    derived from a hash of the row, so partitioning is deterministic across task retries.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    if row_count is None:
        row_count = facts.count()
    task_count = choose_slice_count(facts.sparkSession, row_count)
    if task_count == 1:
        return facts.join(lookup.hint("merge"), list(keys), how)
    hashed_key = key_hash(keys)
    slice_key = array(hashed_key, xxhash64(*facts.columns))
    # A random hash is distributed like the row hash and lets the sample read only the key columns.
    sample_key = array(hashed_key, xxhash64(rand(0)))
    split_points = compute_split_points(
        facts.select(*keys), sample_key, row_count, _SALTS_PER_TASK * task_count
    )
    salted_lookup = with_slice(
        lookup, array(hashed_key, lit(_LONG_MIN)), split_points, "_first"
    )
    salted_lookup = with_slice(
        salted_lookup, array(hashed_key, lit(_LONG_MAX)), split_points, "_last"
    )
    salted_lookup = salted_lookup.select(
        *lookup.columns, explode(sequence("_first", "_last")).alias("_salt")
    )
    return (
        with_slice(facts, slice_key, split_points, "_salt")
        .join(salted_lookup.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_key_hashes(
    facts: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame | None:
    """Return the hashes of keys that repeat in a sample if they cover most rows, otherwise None.

    The sample is small enough for the hashes to be broadcast, and must be large enough that no
    undetected key can fill a task.
    """
    spark = facts.sparkSession
    sample_size = min(
        get_broadcast_threshold(spark) // _HASH_ROW_BYTES, _MAX_KEY_SAMPLES
    )
    if (
        not _SALTS_PER_TASK * choose_slice_count(spark, row_count)
        <= sample_size
        < row_count
    ):
        return None
    sample = facts.select(key_hash(keys).alias("_hash")).sample(
        sample_size / row_count, seed=0
    )
    hot_key_counts = sample.groupBy("_hash").count().filter("count > 1").toArrow()
    if hot_key_counts["count"].to_numpy().sum() < sample_size / 2:
        return None
    return spark.createDataFrame(hot_key_counts.select(["_hash"]))


def _join_on_key_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, how: str
) -> DataFrame:
    return df.join(broadcast(hashes), key_hash(keys) == col("_hash"), how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``lookup``, choosing a strategy by lookup size to minimize shuffling.

    A small lookup table is broadcast. For a large one, only the hot key rows are broadcast and the
    facts with other keys are shuffled. If the hot key rows are also too large, all keys are salted.

    ``lookup`` is read more than once, so store, cache or checkpoint it if it is costly to compute.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    row_count = facts.count()
    hot_hashes = _find_hot_key_hashes(facts, keys, row_count)
    if hot_hashes is None or not fits_broadcast(
        hot_lookup := _join_on_key_hash(lookup, keys, hot_hashes, "left_semi")
    ):
        return salted_join(facts, lookup, keys, how, row_count)
    hot_facts, cold_facts = (
        _join_on_key_hash(facts, keys, hot_hashes, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    hot_joined = hot_facts.join(broadcast(hot_lookup), keys, how)
    return hot_joined.union(cold_facts.join(lookup.hint("merge"), keys, how))


def narrow_to(facts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prefilter ``facts`` to the keys in ``wanted`` with a broadcast semi-join, if possible.

    This is only an optimization for a later join or aggregation. Keys are compared by hash, so null
    matches null and false positives are possible. With too many keys to broadcast, all rows are
    returned. ``wanted`` is read once, regardless of how often the result is evaluated.
    """
    spark = facts.sparkSession
    max_hashes = min(
        get_broadcast_threshold(spark) // _HASH_ROW_BYTES, _MAX_BROADCAST_ROWS
    )
    if max_hashes < 0:
        return facts
    hashes = (
        wanted.select(key_hash(wanted.columns).alias("_hash"))
        .limit(max_hashes + 1)
        .toArrow()
    )
    if len(hashes) > max_hashes:
        return facts
    return _join_on_key_hash(
        facts, wanted.columns, spark.createDataFrame(hashes), "left_semi"
    )


def split_by_bloom_filter(
    facts: DataFrame, wanted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts``, without shuffling it, into rows whose key may be in ``wanted`` and the rest.

    The Bloom filter holds twenty times as many keys as ``narrow_to``. Beyond that, every row is a
    possible match. ``wanted`` is read once, regardless of how often the results are evaluated.
    """
    spark = facts.sparkSession
    word_count = get_broadcast_threshold(spark) // _BLOOM_WORD_ROW_BYTES
    if word_count < 1:
        return facts, facts.limit(0)
    hashed_key = key_hash(wanted.columns).alias("_hash")
    word_idx = expr(f"pmod(shiftright(_hash, 24), {word_count})")
    mask = expr(_BLOOM_MASK_SQL)
    by_word = wanted.select(hashed_key).groupBy(word_idx.alias("_word"))
    bloom_words = by_word.agg(
        bit_or(mask).alias("_bits"), count("*").alias("keys")
    ).toArrow()
    if bloom_words["keys"].to_numpy().sum() > word_count * _MAX_KEYS_PER_WORD:
        return facts, facts.limit(0)
    bloom_filter = spark.createDataFrame(bloom_words.select(["_word", "_bits"]))
    might_contain = (word_idx == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return tuple(
        facts.select("*", hashed_key)
        .join(broadcast(bloom_filter), might_contain, join_type)
        .drop("_hash")
        for join_type in ("left_semi", "left_anti")
    )


def merge_late_changes(
    changes: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    time_col: str,
    high_water_mark: int | None,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Compute ``merge(changes, stored)``, where ``merge`` must pass new keys through unchanged.

    ``time_col`` must be one of the ``keys``. ``high_water_mark`` is an upper bound on its stored
    values, or None if nothing is stored. Changes after it must have new keys, so only late changes
    and the stored rows for their keys are shuffled. ``changes`` should be cached.
    """
    if high_water_mark is None:
        return changes
    late_changes = changes.filter(col(time_col) <= high_water_mark)
    possible_matches, _ = split_by_bloom_filter(stored, late_changes.select(*keys))
    merged = merge(late_changes, possible_matches).select(*changes.columns)
    return changes.filter((col(time_col) > high_water_mark) | isnull(time_col)).union(
        merged
    )
