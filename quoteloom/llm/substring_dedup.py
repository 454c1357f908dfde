"""Remove all occurrences of long repeated word sequences, found by relative Lempel-Ziv parsing."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.llm.arrays import sizes_to_offsets, spread
from quoteloom.llm.lempel_ziv import ReferenceBlock
from quoteloom.llm.repeats import BLOCK_PASSAGES, RepeatSearch, remove_repeats
from quoteloom.llm.tokens import WordTokens
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_WORDS = 35
# Shorter k-grams produce fewer fingerprints, but more chance matches in natural language text.
_GRAM_WORDS = 7


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, and matching runs against the original input. The corpus serves as its own reference,
    partitioned into blocks of about ``block_passages`` passages (see ``repeats``). A document is
    factorized against every block that could contain a long enough match, each time using the
    passage where that match would occur.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (the maximal
    removed word ranges) and ``kept`` (the remaining text, with its original whitespace).

    Nothing is removed from null or short texts, and a null ID is treated like any other ID.
    Duplicate rows get the same result and do not count as repeats of each other. Other columns are
    ignored, and empty input produces no rows.
    """
    keep_fn = partial(_find_unrepeated_windows, min_words=min_words)
    gram_size = min(_GRAM_WORDS, (min_words + 1) // 2)
    deduplicated = remove_repeats(
        docs, RepeatSearch(WordTokens, min_words, gram_size, keep_fn, block_passages)
    )
    return deduplicated.withColumnRenamed("n_tokens", "n_words").withColumn(
        "kept", col("kept").cast("string")
    )


def _find_unrepeated_windows(
    block: pa.RecordBatch, words: WordTokens, min_words: int
) -> np.ndarray:
    """Return a mask that is false where a repeated window of ``min_words`` words starts.

    The reference holds each passage once. Duplicated passages get one extra copy, which represents
    all of their other occurrences.
    """
    duplicated = np.flatnonzero(block["copied"].to_numpy(zero_copy_only=False))
    passage_indices = np.concatenate([np.arange(len(block)), duplicated])
    starts = words.bounds[passage_indices]
    ends = words.bounds[passage_indices + 1]
    word_ids = words.numbered().indices.to_numpy()
    reference = ReferenceBlock(
        word_ids[spread(starts, ends)], sizes_to_offsets(ends - starts)
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[reference.repeated_windows(words.bounds[:-1], min_words)] = False
    return keep_mask
