"""Tests for quality rules against brute force and labels. The low-quality texts are synthetic."""

import math

import pytest
from pyspark.sql.functions import lit

from quoteloom.llm import queries
from quoteloom.llm.quality import jensen_shannon_distance, evaluate_quality
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    generate_prose,
    stored_rows,
    read_document_texts,
)


def test_base_metrics_match_brute_force(spark, corpus_dir):
    rows = collect_sorted_rows(queries.quality_rules(spark, corpus_dir))
    assert [row[:7] for row in rows] == sorted(
        brute_force.base_quality(read_document_texts(corpus_dir))
    )
    assert not any(base_failed and kept for *_, base_failed, kept, _, _ in rows)


def test_distance_filter_agrees_with_held_out_labels(spark, larger_sample_dir):
    scored_df = queries.quality_rules(spark, larger_sample_dir).filter(
        "NOT base_failed"
    )
    kept_by_id = dict(collect_sorted_rows(scored_df.select("doc_id", "kept")))
    labels = stored_rows(larger_sample_dir, "labels", "doc_id", "quality")
    good_kept, bad_kept = (
        [
            kept_by_id[doc_id]
            for doc_id, label in labels
            if label == target and doc_id in kept_by_id
        ]
        for target in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) > 100
    assert sum(bad_kept) <= 0.05 * len(bad_kept) and len(bad_kept) > 20


def test_character_and_word_histograms_detect_different_quality_issues(spark):
    trusted_docs = documents(
        spark, [(doc_id, generate_prose(doc_id)) for doc_id in range(20)]
    )
    words = generate_prose("judged", 400).split()
    cases = {
        "ordinary": (generate_prose("judged", 400), "en", True),
        "just long enough": (generate_prose("short", 50), "en", True),
        "one long number": (
            f"{generate_prose('short', 50)} {'90125' * 10}",
            "en",
            True,
        ),
        "too short": (generate_prose("short", 49), "en", False),
        "symbols": (
            " ".join(word + "#$%" * (len(word) > 5) for word in words),
            "en",
            False,
        ),
        "no common words": (
            " ".join(word for word in words if len(word) > 5),
            "en",
            False,
        ),
        "no reference": (" | ".join(words), "tlh", True),
    }
    docs = documents(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases.values())]
    )
    results = dict(
        zip(cases, sorted(evaluate_quality(docs, trusted=trusted_docs).collect()))
    )
    assert {name: row.kept for name, row in results.items()} == {
        name: cases[name][2] for name in cases
    }
    assert results["symbols"].word_distance == results["ordinary"].word_distance
    assert results["no common words"].character_distance < 0.1
    assert (
        results["too short"].word_distance
        is results["no reference"].word_distance
        is None
    )


def test_jensen_shannon_distance_is_sqrt_of_base_2_divergence(spark):
    pairs = [([3, 1], [6, 2]), ([5, 0], [0, 1]), ([1, 0], [1, 1])]
    result_df = spark.range(1).select(
        *(jensen_shannon_distance(*map(lit, pair)) for pair in pairs)
    )
    assert list(result_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_evaluates_every_edge_case_row(odd_docs):
    expected = [
        (1, 126, True),
        (1, 126, True),
        (1, 120, True),
        (None, 120, True),
        (2, 0, False),
    ]
    assert_rows_equal(
        evaluate_quality(odd_docs).select("doc_id", "n_words", "kept"), expected
    )
