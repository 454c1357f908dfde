"""Deduplicate long byte substrings using suffix arrays, keeping the first occurrence."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quoteloom.llm.documents import KEY_COLUMNS
from quoteloom.llm.repeats import BLOCK_PASSAGES, RepeatSearch, remove_repeats
from quoteloom.llm.suffix_sorting import SHALLOW_DEPTH, sort_suffixes
from quoteloom.llm.tokens import ByteTokens
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_BYTES = 100
# Shorter k-grams produce fewer fingerprints, but more chance matches in natural language text.
_GRAM_BYTES = 28


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shallow_depth: int = SHALLOW_DEPTH,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document ID, then by offset. Matching runs against the original
    input. A match may overlap its earlier occurrence but never crosses a document boundary.
    Suffixes are partitioned into blocks of about ``block_passages`` passages (see ``repeats``), and
    each block is ordered by deep-shallow suffix sorting. Neither ``block_passages`` nor
    ``shallow_depth`` affects the result.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_bytes``, ``spans`` (the maximal
    removed ranges) and ``kept`` (the remaining bytes). A span may split a multi-byte character; use
    ``make_valid_utf8`` to convert ``kept`` to text.

    Nothing is removed from null or short texts. Null IDs sort first, and ties on ID are broken by
    text hash. Duplicate rows get the same result and do not count as repeats of each other. Other
    columns are ignored, and empty input produces no rows.
    """
    keep_fn = partial(
        _find_first_occurrences, min_bytes=min_bytes, shallow_depth=shallow_depth
    )
    gram_size = min(_GRAM_BYTES, (min_bytes + 1) // 2)
    search = RepeatSearch(ByteTokens, min_bytes, gram_size, keep_fn, block_passages)
    return remove_repeats(docs, search).withColumnRenamed("n_tokens", "n_bytes")


def _find_first_occurrences(
    block: pa.RecordBatch, text: ByteTokens, min_bytes: int, shallow_depth: int
) -> np.ndarray:
    """Mark the first suffix, in corpus order, of each group sharing a ``min_bytes``-byte prefix."""
    byte_to_passage = np.repeat(np.arange(len(block)), np.diff(text.bounds))
    starts = np.flatnonzero(text.window_starts(min_bytes))
    # Equal substrings have the same fingerprint at the same relative offset.
    anchors = (
        block["fingerprint"].to_numpy() + block["lead"].to_numpy() + text.bounds[:-1]
    )
    buckets = anchors[byte_to_passage[starts]] - starts
    suffixes, is_group_start = sort_suffixes(
        text.data, starts, buckets, min_bytes, shallow_depth
    )

    sort_keys = (_corpus_order(block) - text.bounds[:-1])[
        byte_to_passage[suffixes]
    ] + suffixes
    first_keys = np.minimum.reduceat(sort_keys, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    keep_mask = np.zeros(len(text), bool)
    keep_mask[suffixes[sort_keys == first_keys]] = True
    return keep_mask


def _corpus_order(block: pa.RecordBatch) -> np.ndarray:
    """Return a block-local sort key for each passage's first byte, by document and then offset."""
    id_ranks, hash_ranks = (
        pc.rank(block[name], null_placement="at_start", tiebreaker="dense").to_numpy()
        for name in KEY_COLUMNS
    )
    doc_ranks = np.unique(
        id_ranks * (len(block) + 1) + hash_ranks, return_inverse=True
    )[1]
    return (doc_ranks << 32) + block["start"].to_numpy()
