"""Tests that extendible hashing splits oversized shards and leaves the rest intact."""

from collections import Counter

import pytest
from pyspark.sql.functions import count_distinct

from quoteloom.llm import queries
from quoteloom.llm.sharding import Sharding
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents


def _assign_shard_prefixes(
    rows: list[tuple[str, int, int]], limit: int, prefix: str = ""
) -> dict[int, str]:
    """Recursively split (hash bits, doc_id, bytes) rows and return each doc_id's shard prefix."""
    if len(rows) < 2 or sum(size for *_, size in rows) <= limit:
        return {doc_id: prefix for _, doc_id, _ in rows}
    buckets = [[row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"]
    return _assign_shard_prefixes(
        buckets[0], limit, prefix + "0"
    ) | _assign_shard_prefixes(buckets[1], limit, prefix + "1")


def test_shards_match_recursive_bucket_splitting(spark, corpus_dir, tmp_path):
    sizes_df = queries.read_corpus_table(spark, corpus_dir).selectExpr(
        "lpad(bin(xxhash64(doc_id)), 64, '0')",
        "doc_id",
        "coalesce(octet_length(text), 0)",
    )
    assignments = queries.sharding(
        spark, corpus_dir, str(tmp_path), max_bytes=30_000
    ).collect()
    assert len(assignments) == sizes_df.count()
    assert {row.doc_id: row.prefix for row in assignments} == _assign_shard_prefixes(
        collect_sorted_rows(sizes_df), 30_000
    )
    bytes_by_shard = Counter()
    for row in assignments:
        bytes_by_shard[row.shard_id] += row.n_bytes
    assert all(row.shard_bytes == bytes_by_shard[row.shard_id] for row in assignments)
    assert all(
        row.shard_bytes <= 30_000 or row.oversized and row.shard_rows == 1
        for row in assignments
    )
    assert len(list(tmp_path.glob("shards/shard_id=*"))) == len(bytes_by_shard)


def test_only_oversized_keys_are_split_across_shards(spark):
    rows = [
        (n, "x" * 10, "en", "hot" if n < 100 else f"site{n % 20}") for n in range(200)
    ]
    docs = documents(spark, rows)
    sharding = Sharding(200, ["source"])
    sharded_df = sharding.assign(docs, sharding.directory(docs))
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                sharded_df.groupBy("shard_id").sum("n_chars")
            )
        )
        <= 200
    )
    shard_counts = dict(
        collect_sorted_rows(
            sharded_df.groupBy("source").agg(count_distinct("shard_id"))
        )
    )
    assert shard_counts.pop("hot") >= 5 and set(shard_counts.values()) == {1}


def test_edge_case_rows_round_trip_through_shards(odd_docs, tmp_path):
    shards_df, directory_df = Sharding(max_bytes=1000).write(odd_docs, str(tmp_path))
    assert_rows_equal(
        shards_df.drop("shard_id"), collect_sorted_rows(odd_docs.drop("shard_id"))
    )
    assert_rows_equal(directory_df.filter("oversized").select("shard_rows"), [(2,)])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        Sharding().write(odd_docs, str(tmp_path))
