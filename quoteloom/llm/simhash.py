"""Detect near-duplicate documents with SimHash and covering locality-sensitive hashing (LSH).

The fingerprint is from Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002), and the masks from Pagh, "Locality-Sensitive Hashing without False Negatives" (2016).
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.arrays import changes, rebatch_by_group
from quoteloom.llm.documents import (
    KEY_COLUMNS,
    select_distinct_documents,
    select_keyed_texts,
)
from quoteloom.llm.expressions import (
    WORD_PATTERN,
    nested_literal,
    lower_ascii,
    extract_matches,
)
from quoteloom.llm.staging import store
from quoteloom.operators.components import connected_components
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 1024
_FINGERPRINT_BITS = 64
_ROWS_PER_BATCH = 2**16


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each document's SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingle hashes. Shingles are sequences of
    ``shingle_words`` ASCII-lowercased words, and duplicates are counted. A shorter text forms a
    single shingle, and a text without words has a fingerprint of zero.
    """
    words = extract_matches(lower_ascii(col("text")), WORD_PATTERN)
    shingle = concat_ws(
        " ", *(get("words", col("pos") + n) for n in range(shingle_words))
    )
    hashes = (
        select_keyed_texts(docs)
        .select(*KEY_COLUMNS, words.alias("words"))
        .select("*", posexplode_outer("words"))
        .filter(zeroifnull("pos") <= greatest(size("words") - shingle_words, lit(0)))
        .select(
            *KEY_COLUMNS,
            when(size("words") > 0, xxhash64(shingle)).otherwise(0).alias("hash"),
        )
    )
    # Pack two 32-bit counters into each long so that one sum covers two bit positions.
    vote_exprs = [
        f"sum(shiftright(hash, {bit}) & {2**32 + 1}) AS votes{bit}" for bit in range(32)
    ]
    majority_exprs = [
        f"if(2 * (shiftright(votes{bit % 32}, {bit // 32 * 32}) & {2**32 - 1}) > shingles,"
        f" shiftleft(1L, {bit}), 0L)"
        for bit in range(_FINGERPRINT_BITS)
    ]
    vote_counts = hashes.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("shingles"), *map(expr, vote_exprs)
    )
    return vote_counts.selectExpr(
        *KEY_COLUMNS, f"{' | '.join(majority_exprs)} AS fingerprint"
    )


def build_covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Build masks such that any ``max_distance`` free bits are all excluded by at least one mask.

    Free bits are those outside ``base_mask``. Each is labelled with a non-zero vector of
    ``max_distance + 1`` bits, and each such vector defines a mask of the bits whose label has an
    odd dot product with it. The labels of the differing bits cannot span the vector space, so some
    vector is orthogonal to all of them. Every mask also includes ``base_mask``. Masks are signed to
    match Spark's long type.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = {
        base_mask
        | sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted((mask + 2**63) % 2**_FINGERPRINT_BITS - 2**63 for mask in masks)


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Build edges that transitively connect fingerprints within Hamming distance ``max_distance``.

    Each distinct fingerprint is assigned to one bucket per mask. Members of a bucket larger than
    ``max_bucket`` already match on its mask, so they are re-bucketed on the remaining bits until
    every bucket is within the limit or has too few free bits to be large. Each bucket emits a
    spanning forest instead of all matching pairs, which preserves the connected components.
    """
    members = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("mask", lit(0).cast("long"))
    )
    masks, final_buckets = {0}, []
    while masks:
        refined_masks = {
            mask: build_covering_masks(max_distance, mask) for mask in masks
        }
        row_masks = nested_literal(refined_masks, "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        bucketed = members.select(
            "fingerprint", explode(row_masks).alias("mask")
        ).withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        bucket_sizes = store(
            bucketed.groupBy("bucket").count().filter("count > 1"), "bucket-sizes"
        )
        bucketed = bucketed.join(bucket_sizes, "bucket")
        should_refine = (col("count") > max_bucket) & _can_be_refined(
            col("mask"), max_distance
        )
        final_buckets.append(bucketed.filter(~should_refine))
        if bucket_sizes.filter(col("count") > max_bucket).isEmpty():
            break
        members = store(bucketed.filter(should_refine), "crowded-buckets")
        masks = {row.mask for row in members.select("mask").distinct().collect()}
    return (
        reduce(DataFrame.union, final_buckets)
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_forests, max_distance=max_distance),
            "fingerprint long, linked long",
        )
    )


def _can_be_refined(mask: Column, max_distance: int) -> Column:
    """Check whether ``mask`` has enough free bits for their labels to span the vector space.

    This guarantees that every refined mask gains at least one bit.
    """
    return _FINGERPRINT_BITS - bit_count(mask) >= 2**max_distance


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the smallest one in its connected component within a bucket."""
    for batch in rebatch_by_group(batches, "bucket", _ROWS_PER_BATCH):
        values = batch["fingerprint"].to_numpy()
        bits = values.view(np.uint64)
        is_last = np.roll(changes(batch["bucket"].to_numpy()), -1)
        roots = np.arange(len(batch))
        rows = np.flatnonzero(~is_last)
        offset = 1
        while len(rows):
            matches = rows[
                np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
            ]
            roots = _union_components(roots, matches, matches + offset)
            rows = rows[~is_last[rows + offset]]
            offset = offset + 1
        has_edge = values != values[roots]
        yield pa.record_batch(
            {"fingerprint": values[has_edge], "linked": values[roots[has_edge]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        edge_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per document with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``
    (the smallest ID in its group) and ``is_first`` (true only for the group's first document by ID).

    Null and empty texts have a fingerprint of zero and are matched like any other text. Null IDs
    sort last, and ties on ID are broken by text hash. Duplicate rows produce a single output row.
    Other columns are ignored, and empty input produces no rows.
    """
    fingerprints_df = store(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, max_bucket)
    )
    grouped = fingerprints_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = store(
        grouped.withColumn("root", coalesce("root", "fingerprint")), "groups"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *KEY_COLUMNS)
    group_stats = grouped.groupBy("root").agg(
        F.min(sort_key).alias("first"), count("*").alias("size")
    )
    first_key = coalesce("first", sort_key)
    return grouped.join(
        store(group_stats.filter("size > 1"), "group-firsts"), "root", "left"
    ).select(
        *KEY_COLUMNS,
        "fingerprint",
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each ``find_near_duplicate_groups`` group as one unchanged row."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("is_first")
    return select_distinct_documents(docs, representatives)
