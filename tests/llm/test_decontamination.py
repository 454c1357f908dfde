"""Test that winnowing finds exactly the same n-gram matches as a brute-force comparison."""

import random

from quoteloom.llm import queries
from quoteloom.llm.decontamination import find_contamination
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    documents,
    generate_prose,
    stored_rows,
    read_document_texts,
    with_conflicting_columns,
)


def test_hits_match_brute_force(spark, corpus_dir):
    items = stored_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = brute_force.decontamination(read_document_texts(corpus_dir), items)
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(queries.decontamination(spark, corpus_dir), expected)


def test_finds_all_hits_in_multi_block_benchmark_with_tied_hashes(spark):
    rng = random.Random(8)
    texts = {n: " ".join(rng.choices("ab", k=rng.randrange(200))) for n in range(40)}
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(8, 40)))) for n in range(16)
    ]
    docs = documents(spark, texts.items())
    benchmark = make_df(spark, items, BENCHMARK_SCHEMA)
    result = find_contamination(docs, benchmark, block_bytes=300)
    expected = [row[:4] for row in brute_force.decontamination(texts, items)]
    assert_rows_equal(
        result.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)"), expected
    )


def test_reports_each_hit_once_despite_duplicates_and_nulls(spark, odd_docs):
    items = [
        (5, "the MIT license"),
        (5, "the MIT license"),
        (None, generate_prose("unnamed", 14)),
    ]
    result = find_contamination(
        odd_docs, with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA))
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "contaminated", "inline_outer(hits)"),
        [
            (1, False, 122, 125, "5"),
            (1, False, None, None, None),
            (None, True, 0, 14, None),
            (2, False, None, None, None),
        ],
    )


def test_empty_benchmark_flags_no_documents(spark, odd_docs):
    result = find_contamination(odd_docs, make_df(spark, [], BENCHMARK_SCHEMA))
    assert_rows_equal(result.select("n_hit", "contaminated"), [(0, False)] * 4)
