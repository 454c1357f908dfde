"""Winnowing: fingerprint each sliding window of a text by its minimum k-gram hash.

The method is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting" (2003). Selection depends only on the window's contents, so identical windows select
the same k-gram at the same offset, and adjacent windows usually share a fingerprint.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from quoteloom.llm.arrays import changes
from quoteloom.llm.tokens import Tokens, mix_bits
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Hash windows in chunks that fit in the CPU cache, regardless of text length.
_STEP = 2**15
_POSITION_MASK = np.uint64(2**32 - 1)


class Fingerprints(NamedTuple):
    """The selected k-grams, each covering the windows that start in ``[start, end)``."""

    value: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Fingerprints":
        return self._make(field[indexer] for field in self)


def winnow(tokens: Tokens, window_size: int, gram_size: int) -> Fingerprints:
    """Fingerprint all windows of ``window_size`` tokens using k-grams of ``gram_size`` tokens.

    Ties go to the leftmost hash. Windows never cross text boundaries.
    """
    token_hashes = tokens.hashes()
    is_window_start = tokens.window_starts(window_size)
    chunk_results = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(token_hashes) - window_size + 1, _STEP):
        chunk = token_hashes[offset : offset + _STEP + window_size - 1].astype(
            np.uint64
        )
        gram_hashes = mix_bits(
            _sliding_reduce(
                chunk, gram_size, lambda left, right: mix_bits(left) + right
            )
        )
        packed_keys = gram_hashes & ~_POSITION_MASK | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        starts = np.flatnonzero(is_window_start[offset : offset + _STEP])
        min_keys = _sliding_reduce(
            packed_keys, window_size - gram_size + 1, np.minimum
        )[starts]
        is_run_start = changes(min_keys)
        min_positions = (min_keys[is_run_start] & _POSITION_MASK).astype(np.int64)
        locations = offset + np.stack(
            [min_positions, starts[is_run_start], starts[np.roll(is_run_start, -1)] + 1]
        )
        chunk_results.append(
            np.vstack([gram_hashes[min_positions].view(np.int64), locations])
        )
    value, position, start, end = np.hstack(chunk_results)
    is_run_start = changes(position)
    return Fingerprints(
        value[is_run_start],
        position[is_run_start],
        start[is_run_start],
        end[np.roll(is_run_start, -1)],
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
