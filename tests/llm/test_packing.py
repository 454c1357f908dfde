"""Tests that sequence packing preserves all tokens, leaves no gaps and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quoteloom.llm import queries
from quoteloom.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from quoteloom.llm.tokenizing import (
    ID_TYPE,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import documents, generate_prose, read_document_texts

_PIECES_SCHEMA = "doc_id long, text_hash long, start long, length long, ids binary"


def _ids(texts: dict, tokenizer_name: str = queries.TOKENIZER) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        for doc_id, text in texts.items()
    }


def _get_validated_sequence_lengths(packed_df) -> list[int]:
    """Return each sequence's token count, asserting that pieces and sequence IDs are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_every_token_belongs_to_exactly_one_piece(spark, corpus_dir):
    packed_df = queries.packing(spark, corpus_dir)
    expected = _ids(read_document_texts(corpus_dir))
    token_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in collect_sorted_rows(
        packed_df
    ):
        assert (start, doc_tokens) == (token_counts[doc_id], len(expected[doc_id]))
        assert checksum == zlib.crc32(expected[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    seq_lengths = _get_validated_sequence_lengths(packed_df)
    assert (
        max(seq_lengths) <= 2048
        and len(seq_lengths) <= 1.02 * sum(seq_lengths) / 2048 + 1
    )


def test_sequences_round_trip_with_whitespace_preserving_tokenizer(spark, sliced):
    texts = {
        doc_id: generate_prose(doc_id, doc_id % 3 * doc_id) for doc_id in range(40)
    }
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts.items()), path, 1, 50), 50
    )
    assert max(_get_validated_sequence_lengths(packed_df)) == 50
    sequences = dict(
        collect_sorted_rows(
            assemble_sequences(packed_df, 0, 50).select("sequence_id", "ids")
        )
    )
    reconstructed = defaultdict(bytes)
    for row in sorted(packed_df.collect()):
        reconstructed[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert reconstructed == {
        doc_id: ids.tobytes()
        for doc_id, ids in _ids(texts, "byte_bpe_50k.json").items()
    }


def test_per_word_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(5)
    fragments = [
        *"aJIsT'.,<=| \n\x1c\x85É9ΣİẞǅK中",
        "\u030c",
        "\u0307",
        "\u0338",
        "'LL",
        "Word",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id % 50)) for doc_id in range(3000)
    }
    texts[3000] = "a<|endoftext|>B. <|ENDOFTEXT|>"
    pieces_df = queries.build_training_pieces(
        documents(spark, texts.items()).repartition(3)
    )
    expected = [(doc_id, ids.tobytes()) for doc_id, ids in _ids(texts).items()]
    assert_rows_equal(pieces_df.select("doc_id", "ids"), expected)


def test_per_word_tokenization_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="cannot be applied word by word"):
        tokenize_into_pieces(
            documents(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
            8,
            by_word=True,
        )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    pieces_df = make_df(
        spark,
        [(size, 0, 0, size, b"\7\0\0\0" * size) for size in (4, 6)],
        _PIECES_SCHEMA,
    )
    sequences_df = assemble_sequences(pack_pieces(pieces_df, 8), pad_id=9, capacity=8)
    expected = [(4, b"\7\0\0\0" * 4), (6, b"\7\0\0\0" * 6 + b"\t\0\0\0" * 2)]
    assert_rows_equal(sequences_df.select("n_tokens", "ids"), expected)


def test_assigns_piece_to_shortest_pack_instead_of_best_fit():
    patterns = shortest_pack_first({8: 2, 6: 3, 2: 1}, 10)
    expected = {((8, 1),): 2, ((6, 1), (2, 1)): 1, ((6, 1),): 2}
    assert {pattern.runs: pattern.count for pattern in patterns} == expected


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_patterns_preserve_length_histogram(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for used, runs, count in patterns:
        assert used == sum(length * repeats for length, repeats in runs) <= 64
        packed_counts.update({length: repeats * count for length, repeats in runs})
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sum(pattern.count for pattern in patterns if pattern.used <= 32) <= 1


def test_plans_a_trillion_pieces_with_little_padding():
    rng = random.Random(3)
    histogram = Counter(int(rng.lognormvariate(6, 1)) % 2048 + 1 for _ in range(50_000))
    patterns = shortest_pack_first(
        {length: count * 20_000_000 for length, count in histogram.items()}, 2048
    )
    total_tokens = sum(pattern.used * pattern.count for pattern in patterns)
    assert total_tokens > 0.995 * 2048 * sum(pattern.count for pattern in patterns)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces do not have 1 to 8 tokens"):
        pack_pieces(
            make_df(
                spark, [(1, 0, 0, 9), (2, 0, 0, None), (3, 0, 0, 8)], _PIECES_SCHEMA
            ),
            8,
        )
