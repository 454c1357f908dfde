"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from quoteloom.llm import queries
from quoteloom.llm.simhash import (
    build_covering_masks,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from quoteloom.operators.components import connected_components
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import read_document_texts


def test_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.simhash_dedup(read_document_texts(corpus_dir))
    assert any(doc_id != root for doc_id, _, root in expected)
    assert_rows_equal(queries.simhash_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_some_mask_excludes_all_differing_bits_within_hamming_distance(distance):
    for fixed_mask in (0, build_covering_masks(distance)[0]):
        masks = build_covering_masks(distance, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert len(masks) < 2 ** (distance + 1)
        for differing_bits in combinations(free_bits, distance):
            assert any(not mask & sum(differing_bits) for mask in masks)


@pytest.mark.parametrize("max_bucket", [1000, 4])
def test_edges_preserve_connectivity_in_dense_fingerprint_cluster(spark, max_bucket):
    rng = random.Random(4)
    center = rng.getrandbits(64)
    bits = [*range(0, 64, 3)]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(3, 6)))
        for _ in range(400)
    }
    signed_values = [value - 2**64 * (value >> 63) for value in fingerprints]
    roots = brute_force.find_connected_components(
        {value: value for value in signed_values}, 2
    )
    assert 20 < len(set(roots.values())) < 300
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values * 2], "fingerprint long"
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, 2, max_bucket)
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_edge_case_rows_produce_one_row_per_document(odd_docs):
    groups_df = find_near_duplicate_groups(odd_docs).select(
        "doc_id", "component_id", "is_first"
    )
    assert_rows_equal(
        groups_df, [(1, 1, True), (1, 1, True), (None, None, True), (2, 2, True)]
    )
