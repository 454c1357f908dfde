"""Tests for byte-level and word-level deduplication against brute-force implementations."""

import pytest

from quoteloom.llm import queries
from quoteloom.llm.substring_dedup import remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_prose, read_document_texts


@pytest.fixture
def boilerplate() -> dict[int, str]:
    """Return texts sharing one passage, with varying prefixes and suffixes that can also repeat."""
    passage = generate_prose("boilerplate", 7)
    return {
        n: f"{generate_prose(n % 23, 5)} {passage} {generate_prose(-n % 31, 6)}"
        for n in range(60)
    }


def test_byte_dedup_matches_brute_force(spark, corpus_dir):
    expected = brute_force.suffix_dedup(read_document_texts(corpus_dir))
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_rows_equal(queries.suffix_dedup(spark, corpus_dir), expected)


def test_word_dedup_matches_brute_force(spark, corpus_dir):
    expected = brute_force.substring_dedup(read_document_texts(corpus_dir))
    assert any(0 < removed < size for _, size, removed, _ in expected)
    assert_rows_equal(queries.substring_dedup(spark, corpus_dir), expected)


def test_byte_dedup_is_exact_when_oversized_blocks_are_split(spark, boilerplate):
    deduped_df = remove_repeated_bytes(
        documents(spark, boilerplate.items()), 60, block_passages=3
    )
    actual = [
        (doc_id, brute_force.sha256(text))
        for doc_id, text in collect_sorted_rows(deduped_df.select("doc_id", "kept"))
    ]
    assert actual == [
        (row[0], row[-1]) for row in brute_force.suffix_dedup(boilerplate, 60)
    ]


def test_word_dedup_is_exact_when_oversized_blocks_are_split(spark, boilerplate):
    deduped_df = remove_repeated_words(
        documents(spark, boilerplate.items()), 9, block_passages=3
    )
    rows = collect_sorted_rows(deduped_df.select("doc_id", "kept"))
    actual = [
        (doc_id, brute_force.sha256(" ".join(text.split()))) for doc_id, text in rows
    ]
    assert actual == [
        (row[0], row[-1]) for row in brute_force.substring_dedup(boilerplate, 9)
    ]


def test_word_dedup_preserves_whitespace_around_retained_words(spark):
    docs = documents(spark, [(1, "Title\n\na b\tc  end"), (2, "a b c")])
    actual = collect_sorted_rows(
        remove_repeated_words(docs, 3).select("doc_id", "kept", "spans")
    )
    assert actual == [
        (1, "Title\n\n  end", [{"start": 1, "end": 4}]),
        (2, "", [{"start": 0, "end": 3}]),
    ]


@pytest.mark.parametrize(
    ("remove", "spans_of_original"),
    [(remove_repeated_bytes, 0), (remove_repeated_words, 1)],
)
def test_duplicate_rows_count_as_one_document_and_null_id_is_valid(
    odd_docs, remove, spans_of_original
):
    null_id_df = odd_docs.filter("doc_id IS NULL")
    deduped_df = remove(
        odd_docs.union(null_id_df.withColumn("doc_id", null_id_df.n_chars * 0))
    )
    expected = [(1, 0), (1, 0), (1, 0), (2, 0), (None, spans_of_original), (0, 1)]
    assert_rows_equal(deduped_df.selectExpr("doc_id", "size(spans)"), expected)
