"""Spark pipeline that co-locates identical token windows in a corpus and removes duplicates.

A corpus-wide index does not fit in one task, and shuffling every window would move the corpus size
times the window length. Instead, windows are partitioned by their winnowing fingerprint, which
identical windows share, and adjacent windows are shuffled together as one *passage*:

1. Count fingerprints. Windows whose fingerprint occurs once are retained without further checks.
2. Extract the remaining windows as passages, and deduplicate identical passages to one row.
3. Split hot fingerprints (those with too many distinct passages) into individual windows, which are
   deduplicated again and partitioned by their own hash. This bounds the block size.
4. Index each *block* of passages to decide which windows to retain. The caller supplies this step.
   It compares tokens, so hash collisions affect performance but not correctness.
5. Remove from each document all text covered by a window that was not retained.

Only retained windows are joined back to the documents, so a passage with a billion copies is one
row after step 2 and is never joined to its copies.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from quoteloom.llm.arrays import (
    CHUNK_BYTES,
    build_binary_array,
    chunk_batches,
    build_list_array,
    ranges_to_mask,
    merge_ranges,
    sizes_to_offsets,
    slice_by_size,
    find_runs,
    rebatch_by_group,
)
from quoteloom.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    join_results,
)
from quoteloom.llm.staging import staged, store
from quoteloom.llm.tokens import Tokens
from quoteloom.llm.winnowing import winnow
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

BLOCK_PASSAGES = 4096

_RANGES_SCHEMA = f"{KEY_SCHEMA}, start long, end long"
_PASSAGES_SCHEMA = (
    f"{KEY_SCHEMA}, start long, fingerprint long, lead long, passage binary"
)
_WINDOWS_SCHEMA = f"{KEY_SCHEMA}, start long, copied boolean, passage binary"
_DEDUPED_TEXTS_SCHEMA = f"{KEY_SCHEMA}, n_tokens long, spans array<struct<start long, end long>>, kept binary"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(docs: DataFrame, search: "RepeatSearch") -> DataFrame:
    """Return each row's ``n_tokens``, maximal removed ``spans`` and remaining bytes (``kept``)."""
    if search.window < 2:
        raise ValueError("a window needs at least two tokens")
    texts = select_keyed_texts(docs)
    with (
        staged(_find_unique_windows(texts, search), "lone-windows") as unique_windows,
        staged(
            _extract_passages(join_results(texts, unique_windows), search), "passages"
        ) as passages,
        staged(
            _find_hot_fingerprints(passages, search), "crowded-fingerprints"
        ) as hot_fingerprints,
    ):
        block_ranges = (
            _split_hot_fingerprints(passages, hot_fingerprints, search)
            .repartition("fingerprint")
            .sortWithinPartitions("fingerprint")
            .mapInArrow(search.judge_blocks, _RANGES_SCHEMA)
        )
        unique_ranges = unique_windows.select(
            *KEY_COLUMNS, inline(arrays_zip("starts", "ends"))
        )
        retained_ranges = store(
            _collect_document_ranges(block_ranges.union(unique_ranges)),
            "spared-windows",
        )
    return join_results(texts, retained_ranges).mapInArrow(
        search.cut_texts, _DEDUPED_TEXTS_SCHEMA
    )


def _find_unique_windows(texts: DataFrame, search: "RepeatSearch") -> DataFrame:
    location_aggs = [F.min(name).alias(name) for name in (*KEY_COLUMNS, "start", "end")]
    fingerprints = texts.mapInArrow(
        search.fingerprint_texts, f"{_RANGES_SCHEMA}, fingerprint long"
    )
    counts = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("uses"), *location_aggs
    )
    return _collect_document_ranges(counts.filter("uses = 1"))


def _extract_passages(texts: DataFrame, search: "RepeatSearch") -> DataFrame:
    passages = texts.mapInArrow(search.cut_passages, _PASSAGES_SCHEMA)
    return _deduplicate_passages(passages.withColumn("copied", lit(False)))


def _find_hot_fingerprints(passages: DataFrame, search: "RepeatSearch") -> DataFrame:
    counts = passages.groupBy("fingerprint").count()
    return counts.filter(col("count") > search.block_passages).select("fingerprint")


def _split_hot_fingerprints(
    passages: DataFrame, hot_fingerprints: DataFrame, search: "RepeatSearch"
) -> DataFrame:
    windows = (
        passages.join(hot_fingerprints, "fingerprint", "left_semi")
        .hint("rebalance")
        .mapInArrow(search.cut_windows, _WINDOWS_SCHEMA)
        .withColumns({"fingerprint": xxhash64("passage"), "lead": lit(0).cast("long")})
    )
    return passages.join(hot_fingerprints, "fingerprint", "left_anti").unionByName(
        _deduplicate_passages(windows)
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    location = struct(*KEY_COLUMNS, "start")
    has_duplicates = F.max("copied") | (F.min(location) != F.max(location))
    return (
        passages.groupBy("fingerprint", "lead", "passage")
        .agg(F.min(location).alias("earliest"), has_duplicates.alias("copied"))
        .select("fingerprint", "lead", "passage", "earliest.*", "copied")
    )


def _collect_document_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each document's ranges into sorted ``starts`` and ``ends``, merging adjacent ones.

    Input ranges must not overlap.
    """
    starts = collect_list("start")
    ends = collect_list("end")
    return (
        ranges.repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(array_except(starts, ends)).alias("starts"),
            sort_array(array_except(ends, starts)).alias("ends"),
        )
    )


@dataclass(frozen=True)
class RepeatSearch:
    """Executor-side steps for finding repeated windows of ``window`` tokens.

    Windows are fingerprinted with k-grams of ``gram`` tokens. ``spare`` takes a block and its tokens
    and returns a per-token mask of whether to retain the window starting at that token.

    A block holds the distinct ``passage`` values for a set of ``fingerprint`` values. Each row also
    has ``lead``, the number of tokens before the fingerprint's k-gram; the ``doc_id``, ``text_hash``
    and ``start`` of the passage's first occurrence; and ``copied``, whether it has duplicates.
    """

    split: Callable[[pa.Array], Tokens]
    window: int
    gram: int
    spare: Callable[[pa.RecordBatch, Tokens], np.ndarray]
    block_passages: int = BLOCK_PASSAGES

    def fingerprint_texts(self, batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            tokens = self.split(batch["text"])
            fingerprints = winnow(tokens, self.window, self.gram)
            rows = tokens.text_of(fingerprints.start)
            start = fingerprints.start - tokens.bounds[rows]
            end = fingerprints.end - tokens.bounds[rows]
            yield _build_keyed_batch(
                batch, rows, start=start, end=end, fingerprint=fingerprints.value
            )

    def cut_passages(self, batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            tokens = self.split(batch["text"])
            fingerprints = winnow(tokens, self.window, self.gram)
            candidates = fingerprints.select(
                ~_retained_token_mask(batch, tokens)[fingerprints.start]
            )
            sizes = candidates.end - candidates.start + self.window
            for chunk in map(candidates.select, slice_by_size(sizes, CHUNK_BYTES)):
                rows = tokens.text_of(chunk.start)
                yield _build_keyed_batch(
                    batch,
                    rows,
                    start=chunk.start - tokens.bounds[rows],
                    fingerprint=chunk.value,
                    lead=chunk.position - chunk.start,
                    passage=tokens.passages(chunk.start, chunk.end + self.window - 1),
                )

    def cut_windows(self, batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "passage"):
            tokens = self.split(batch["passage"])
            windows = np.flatnonzero(tokens.window_starts(self.window))
            for starts in np.array_split(
                windows, len(windows) * self.window // CHUNK_BYTES + 1
            ):
                rows = tokens.text_of(starts)
                yield _build_keyed_batch(
                    batch,
                    rows,
                    start=starts
                    - tokens.bounds[rows]
                    + batch["start"].to_numpy()[rows],
                    copied=batch["copied"].take(rows),
                    passage=tokens.passages(starts, starts + self.window),
                )

    def judge_blocks(self, batches: Batches) -> Batches:
        for block in rebatch_by_group(batches, "fingerprint", self.block_passages):
            tokens = self.split(block["passage"])
            starts, ends = find_runs(
                self.spare(block, tokens) & tokens.window_starts(self.window)
            )
            rows = tokens.text_of(starts)
            offsets = block["start"].to_numpy()[rows] - tokens.bounds[rows]
            yield _build_keyed_batch(
                block, rows, start=starts + offsets, end=ends + offsets
            )

    def cut_texts(self, batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "text"):
            tokens = self.split(batch["text"])
            starts, ends = find_runs(
                tokens.window_starts(self.window) & ~_retained_token_mask(batch, tokens)
            )
            ends = ends + self.window - 1
            rows, starts, ends = merge_ranges(tokens.text_of(starts), starts, ends)
            byte_starts, byte_ends = tokens.byte_ranges(starts, ends)
            removed_offsets = sizes_to_offsets(byte_ends - byte_starts)[
                np.searchsorted(rows, np.arange(len(batch) + 1))
            ]
            retained_bytes = tokens.data[
                ~ranges_to_mask(byte_starts, byte_ends, len(tokens.data))
            ]
            doc_offsets = tokens.bounds[rows]
            yield _build_keyed_batch(
                batch,
                np.arange(len(batch)),
                n_tokens=np.diff(tokens.bounds),
                spans=build_list_array(
                    rows, len(batch), start=starts - doc_offsets, end=ends - doc_offsets
                ),
                kept=build_binary_array(
                    retained_bytes, tokens.byte_bounds - removed_offsets
                ),
            )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch of the document keys at ``rows`` in ``batch``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(rows) for name in KEY_COLUMNS} | columns
    )


def _retained_token_mask(batch: pa.RecordBatch, tokens: Tokens) -> np.ndarray:
    doc_offsets = np.repeat(
        tokens.bounds[:-1], pc.list_value_length(batch["starts"]).fill_null(0)
    )
    starts, ends = (
        doc_offsets + batch[name].flatten().to_numpy() for name in ("starts", "ends")
    )
    return ranges_to_mask(starts, ends, len(tokens))
