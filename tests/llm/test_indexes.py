"""Tests for the per-block index structures against their reference definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.arrays import sizes_to_offsets, rebatch_by_group
from quoteloom.llm.lempel_ziv import ReferenceBlock
from quoteloom.llm.suffix_sorting import sort_suffixes
from quoteloom.llm.tokens import ByteTokens, WordTokens
from quoteloom.llm.winnowing import winnow
from tests.llm.brute_force import sliding_windows, split_words
from tests.llm.corpora import generate_prose

_NO_DEADLINE_SETTINGS = settings(deadline=None, database=None)
_REPETITIVE_CHUNKS = st.lists(
    st.sampled_from([b"a", b"\xff", b"\0", b"abcab" * 5]), max_size=30
)
_TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=20)


@_NO_DEADLINE_SETTINGS
@given(
    _REPETITIVE_CHUNKS.map(b"".join),
    st.integers(1, 70),
    st.sampled_from([0, 8, 16, 99]),
)
def test_suffixes_are_sorted_at_every_shallow_depth(data, depth, shallow_depth):
    starts = np.arange(len(data))
    text = np.frombuffer(data, np.uint8)
    suffixes, is_group_start = sort_suffixes(
        text, starts, starts % 2, depth, shallow_depth
    )
    keys = [
        (start % 2, data[start : start + depth].ljust(depth, b"\0"))
        for start in suffixes
    ]
    assert sorted(suffixes) == list(starts) and keys == sorted(keys)
    assert list(is_group_start) == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@_NO_DEADLINE_SETTINGS
@given(st.lists(_TOKENS, min_size=1, max_size=5), st.integers(2, 8))
def test_greedy_factors_and_repeated_windows_match_brute_force(texts, window_size):
    bounds = sizes_to_offsets([len(text) for text in texts])
    block = ReferenceBlock(np.concatenate(texts), bounds)

    def is_repeated(tokens) -> bool:
        return (
            sum(
                sliding_windows(text, len(tokens)).count(tuple(tokens))
                for text in texts
            )
            > 1
        )

    factors, repeated_starts = [], []
    for text, offset in zip(texts, bounds):
        repeated_starts += [
            offset + i
            for i, window in enumerate(sliding_windows(text, window_size))
            if is_repeated(window)
        ]
        start = 0
        while start < len(text):
            ends = [
                end
                for end in range(start + 1, len(text) + 1)
                if is_repeated(text[start:end])
            ]
            factors.append(
                (offset + start, offset + (start := max(ends, default=start + 1)))
            )
    assert list(zip(*block.factorize(bounds[:-1]))) == factors
    assert sorted(block.repeated_windows(bounds[:-1], window_size)) == repeated_starts


def test_winnow_selects_one_context_independent_fingerprint_per_window():
    long_text = generate_prose("winnowed", 12_000).encode()
    tokens = ByteTokens(
        pa.array([b"", long_text, b"short", b"?" + long_text[30_000:], b"a" * 90])
    )
    fingerprints = winnow(tokens, 40, 9)
    selections = {}
    data = tokens.data.tobytes()
    for value, position, first_start, end in zip(*fingerprints):
        for start in range(first_start, end):
            selection = selections.setdefault(
                data[start : start + 40], (value, position - start)
            )
            assert (
                selection == (value, position - start) and 0 <= position - start <= 31
            )
    assert (fingerprints.end - fingerprints.start).sum() == tokens.window_starts(
        40
    ).sum()
    assert len(fingerprints.value) < 2.2 * len(data) / 33


@_NO_DEADLINE_SETTINGS
@given(st.lists(st.text("aé \n\x0b\xa0", max_size=30), min_size=2, max_size=6))
def test_word_tokens_do_not_cross_text_boundaries(texts):
    words = WordTokens(pa.array(texts)[1:])
    passages = words.passages(words.bounds[:-1], words.bounds[1:]).to_pylist()
    assert passages == [" ".join(split_words(text)).encode() for text in texts[1:]]
    word_values = words.numbered().to_pylist()
    assert len(set(zip(word_values, words.hashes()))) == len(set(word_values))


def test_rebatching_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2, 2], [2, 3, 4, 5, 5])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", 2)
    ]
    assert rebatched == [[1, 1], [2, 2, 2, 2], [3, 4], [5, 5]]
