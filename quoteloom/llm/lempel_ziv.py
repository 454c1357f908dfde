"""Vectorized relative Lempel-Ziv parsing of texts against one indexed reference block.

The method is from Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes for
Large-Scale Storage and Retrieval" (2010). Here the texts are themselves part of the reference, so a
factor may match any position in the reference except its own.
"""

import numpy as np

from quoteloom.llm.arrays import changes, spread
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)


class ReferenceBlock:
    """Suffix array over texts encoded as token IDs; text ``i`` is ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        positions = np.arange(len(tokens))
        self.remaining = np.repeat(bounds[1:], np.diff(bounds)) - positions
        # Prefix doubling: level k ranks the first 2**k tokens of each suffix, up to its text's end.
        self._levels = [tokens.astype(np.int32)]
        self._suffixes = np.argsort(tokens)
        while (prefix_len := 2 ** (len(self._levels) - 1)) < self.remaining.max(
            initial=0
        ):
            ranks = self._levels[-1].astype(np.int64)
            rank_pairs = ranks << 32 | np.where(
                self.remaining > prefix_len, np.roll(ranks, -prefix_len) + 1, 0
            )
            self._suffixes = np.argsort(rank_pairs)
            self._levels.append(np.empty(len(tokens), np.int32))
            self._levels[-1][self._suffixes] = np.cumsum(
                changes(rank_pairs[self._suffixes])
            )
        self._ranks = np.empty_like(positions)
        self._ranks[self._suffixes] = positions

    def longest_match(self, starts: np.ndarray) -> np.ndarray:
        """Return, for each start, the length in tokens of its longest match elsewhere in the block."""
        longest = np.zeros(len(starts), np.int64)
        for adjacent_ranks in (self._ranks[starts] - 1, self._ranks[starts] + 1):
            candidates = self._suffixes[adjacent_ranks % len(self._suffixes)]
            lengths = np.where(
                candidates == starts, 0, self._common_length(starts, candidates)
            )
            longest = np.maximum(longest, lengths)
        return longest

    def _common_length(
        self, left_starts: np.ndarray, right_starts: np.ndarray
    ) -> np.ndarray:
        max_lengths = np.minimum(
            self.remaining[left_starts], self.remaining[right_starts]
        )
        lengths = np.zeros(len(left_starts), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            left, right = (
                ranks.take(starts + lengths, mode="clip")
                for starts in (left_starts, right_starts)
            )
            lengths += (
                (left == right) & (lengths + 2**level <= max_lengths)
            ) * 2**level
        return lengths

    def factorize(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parse greedily from each start to the end of its text and return the factor ranges.

        Each factor is the longest match following the previous factor, or one unmatched token.
        """
        factor_starts = [starts[:0]]
        factor_ends = [starts[:0]]
        while len(starts):
            lengths = np.maximum(self.longest_match(starts), 1)
            factor_starts.append(starts)
            factor_ends.append(starts + lengths)
            starts = factor_ends[-1][lengths < self.remaining[starts]]
        return np.sort(np.concatenate(factor_starts)), np.sort(
            np.concatenate(factor_ends)
        )

    def repeated_windows(self, starts: np.ndarray, window: int) -> np.ndarray:
        """Return the start of each repeated ``window``-token sequence in the texts at ``starts``.

        A window contained in a factor is a known repeat. A window that crosses a factor boundary
        can only be a repeat if it ends within the next factor (otherwise that factor would be
        longer), so only those candidates are looked up.
        """
        factor_starts, factor_ends = self.factorize(starts)
        crossing_starts = np.maximum(factor_starts, factor_ends - window + 1)
        next_ends = np.minimum(
            np.append(factor_ends[1:], factor_ends[-1:]),
            factor_starts + self.remaining[factor_starts],
        )
        candidates = spread(
            crossing_starts,
            np.clip(next_ends - window + 1, crossing_starts, factor_ends),
        )
        confirmed = candidates[self.longest_match(candidates) >= window]
        return np.concatenate([spread(factor_starts, crossing_starts), confirmed])
