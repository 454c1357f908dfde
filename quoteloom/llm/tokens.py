"""Represent a batch of texts as a flat sequence of byte or word tokens."""

import string
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.llm.arrays import (
    build_binary_array,
    sliding_uint64,
    flatten_bytes,
    ranges_to_mask,
    sizes_to_offsets,
    spread,
)
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)


class Tokens(ABC):
    """A flat token sequence in which text ``i`` occupies ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_bytes(texts)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return a mask of the start positions where ``window_size`` tokens fit within one text."""
        starts, ends = self.bounds[:-1], self.bounds[1:]
        return ranges_to_mask(
            starts, np.maximum(starts, ends - window_size + 1), len(self)
        )

    @abstractmethod
    def hashes(self) -> np.ndarray:
        """Return an unsigned hash for each token. Equal tokens have equal hashes."""

    @abstractmethod
    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Serialize token ranges to byte strings that are equal if and only if their tokens are."""

    @abstractmethod
    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges to the corresponding byte ranges in ``data``."""


class ByteTokens(Tokens):
    """A token sequence with one token per byte."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.bounds = self.byte_bounds

    def hashes(self) -> np.ndarray:
        return self.data

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return build_binary_array(
            self.data[spread(starts, ends)], sizes_to_offsets(ends - starts)
        )

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


class WordTokens(Tokens):
    """A token sequence of words delimited by ``separators`` (ASCII whitespace by default)."""

    def __init__(self, texts: pa.Array, separators: bytes = string.whitespace.encode()):
        super().__init__(texts)
        word_byte_table = bytes(value not in separators for value in range(256))
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        self._words_and_gaps = build_binary_array(self.data, offsets)

    def at(self, positions: np.ndarray) -> pa.Array:
        """Return the words at the given token positions."""
        return self._words_and_gaps.take(2 * positions)

    def numbered(self) -> pa.DictionaryArray:
        """Return all words as a dictionary-encoded array."""
        return self.at(np.arange(len(self))).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Hash each word using its length and its first and last eight bytes."""
        byte_windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = byte_windows[self.starts] >> excess_bits
        tail = byte_windows[np.maximum(self.ends - 8, self.starts)] >> excess_bits
        return mix_bits(mix_bits(head) + tail) + lengths.astype(np.uint64)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = sizes_to_offsets(ends - starts).astype(np.int32)
        word_lists = pa.ListArray.from_arrays(offsets, self.at(spread(starts, ends)))
        return pc.binary_join(word_lists, b" ")

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.ends[ends - 1]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
