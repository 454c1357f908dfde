"""Byte-level, variable-order Markov models of short strings, stored together for two classes.

Each n-gram is packed into one integer with a nine-bit digit per byte and the predicted byte last.
Digits are never zero, so n-grams of all orders can share one table. Dropping the last digit gives
the context.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quoteloom.llm.arrays import changes, flatten_bytes, spread
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

MAX_ORDER = 6
DIGIT_BITS = 9
# Marks the start and end of a string. Regular bytes are encoded as their value plus one.
_BOUNDARY_TOKEN = 257
# IDs and other random substrings produce many singleton contexts. A smoothing weight above the
# standard value of 1 keeps them from outweighing real words.
_SMOOTHING = 8

# Sorted n-grams and, for each, three per-class statistics: the n-gram count, the context count and
# the number of distinct successors of the context.
FetchedCounts = tuple[np.ndarray, np.ndarray]


def extract_ngrams(
    strings: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the row index and n-grams (context lengths 0 to ``order``) per byte and end token."""
    data, offsets = flatten_bytes(strings)
    digits = np.insert(data.astype(np.int64) + 1, offsets[1:], _BOUNDARY_TOKEN)
    sizes = np.diff(offsets) + 1
    positions = spread(np.zeros_like(sizes), sizes)

    def iter_ngrams_by_order() -> Iterator[np.ndarray]:
        ngrams = np.zeros_like(digits)
        for lag in range(order + 1):
            lagged_digits = np.where(
                positions < lag, _BOUNDARY_TOKEN, np.roll(digits, lag)
            )
            ngrams = ngrams | lagged_digits << DIGIT_BITS * lag
            yield ngrams

    return np.repeat(np.arange(len(strings)), sizes), iter_ngrams_by_order()


class TwoClassMarkovModel:
    """Witten-Bell interpolated model built from ``ngrams`` and their ``counts`` in two classes.

    Each byte is predicted from the longest context observed in the class. The more distinct
    successors a context has, the more weight goes to the next shorter context.

    For each context, the model must hold either all of its n-grams or none. If some contexts are
    stored elsewhere, look up the n-grams returned by ``lacking`` and pass their counts as
    ``fetched`` along with the strings.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_indices]
        self.counts = counts[sort_indices]
        self.contexts, context_starts = np.unique(
            self.grams >> DIGIT_BITS, return_index=True
        )
        ngram_stats = np.hstack([self.counts, self.counts > 0])
        self.uses_and_followers = np.add.reduceat(ngram_stats, context_starts)

    def lacking(self, strings: pa.Array) -> np.ndarray:
        """Return the distinct n-grams of ``strings`` whose context is missing from this model."""
        ngrams = np.sort(np.concatenate([*extract_ngrams(strings, self.order)[1]]))
        ngrams = ngrams[changes(ngrams)]
        context_stats = _look_up(
            self.contexts, self.uses_and_followers, ngrams >> DIGIT_BITS
        )
        return ngrams[~context_stats.any(axis=1)]

    def probabilities(
        self, strings: pa.Array, fetched: FetchedCounts | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and per-class probabilities of each byte and end token."""
        row_indices, ngrams_by_order = extract_ngrams(strings, self.order)
        probs = np.full((len(row_indices), 2), 1 / _BOUNDARY_TOKEN)
        for ngrams in ngrams_by_order:
            counts = _look_up(self.grams, self.counts, ngrams)
            context_stats = _look_up(
                self.contexts, self.uses_and_followers, ngrams >> DIGIT_BITS
            )
            if fetched is not None:
                fetched_stats = _look_up(*fetched, ngrams)
                counts = counts + fetched_stats[:, :2]
                context_stats = context_stats + fetched_stats[:, 2:]
            context_counts = context_stats[:, :2]
            backoff_weights = _SMOOTHING * np.maximum(context_stats[:, 2:], 1)
            probs = (counts + backoff_weights * probs) / (
                context_counts + backoff_weights
            )
        return row_indices, probs

    def log_ratios(
        self, strings: pa.Array, fetched: FetchedCounts | None = None
    ) -> np.ndarray:
        """Return each string's log-likelihood ratio of class 1 to class 0, in bits per byte."""
        row_indices, probs = self.probabilities(strings, fetched)
        return np.bincount(
            row_indices, np.log2(probs[:, 1] / probs[:, 0])
        ) / np.bincount(row_indices)


def _look_up(keys: np.ndarray, rows: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the row for each query key, or zeros if it is not in the sorted ``keys``."""
    if not len(keys):
        return np.zeros((len(query_keys), rows.shape[1]))
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return rows[indices] * (keys[indices] == query_keys)[:, None]
