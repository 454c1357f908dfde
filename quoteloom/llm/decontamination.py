"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are fingerprinted the same way and joined on fingerprint, then each
match is extended word by word. Identical windows always select the same fingerprint, so there are
no false negatives. The extension compares the actual words, so there are no false positives.

The corpus is never shuffled. The benchmark is split into blocks of bounded size, and each block's
fingerprints are broadcast for one scan of the corpus.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    expr,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from quoteloom.llm.arrays import (
    chunk_batches,
    build_list_array,
    merge_ranges,
    slice_by_size,
    spread,
)
from quoteloom.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    drop_documents,
    select_keyed_texts,
)
from quoteloom.llm.shared_values import PortableBroadcast
from quoteloom.llm.staging import staged, store
from quoteloom.llm.tokens import WordTokens
from quoteloom.llm.winnowing import winnow
from quoteloom.operators.ordered import SlicedOrder
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 2**25

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_PAIRS_PER_BATCH = 2**18
_SCAN_SCHEMA = f"{KEY_SCHEMA}, n_words long, hits array<struct<start long, end long, item_id string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans where documents share ``window_words`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items shorter than the window must match in
    full. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    corpus is scanned once per ``block_bytes`` of benchmark data, and each block's index is a few
    times that size.

    Returns one row per document with ``doc_id``, ``text_hash``, ``n_words``, ``hits`` (matched word
    ranges and their item IDs), ``item_ids`` (sorted, distinct strings), ``n_hit`` (the number of
    words covered by any hit) and ``contaminated`` (true if ``n_hit`` is positive and at least
    ``min_hit_percent`` percent of ``n_words``).

    Null and empty texts have zero words in both inputs. Items with a null ID produce hits but are
    omitted from ``item_ids``. Duplicate rows in either input count once, and other columns are
    ignored. Empty ``docs`` returns no rows, and an empty benchmark flags no documents.
    """
    texts = select_keyed_texts(docs)
    with staged(_assign_blocks(benchmark, block_bytes), "benchmark") as items:
        block_ids = sorted(
            row.block for row in items.select("block").distinct().collect()
        ) or [0]
        scans = [
            _scan(texts, items.filter(col("block") == block_id), window_words)
            for block_id in block_ids
        ]
    hits = sort_array(flatten(collect_set("hits")))
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words")
    return (
        reduce(DataFrame.union, scans)
        .groupBy(*KEY_COLUMNS, "n_words")
        .agg(hits.alias("hits"))
        .withColumn(
            "item_ids", sort_array(array_distinct(array_compact("hits.item_id")))
        )
        .withColumn("n_hit", _covered_length(col("hits")))
        .withColumn("contaminated", is_contaminated)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving other rows unchanged."""
    results = find_contamination(docs, benchmark, **options)
    return drop_documents(
        docs, store(results.filter("contaminated").select(*KEY_COLUMNS), "contaminated")
    )


def _assign_blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    """Assign distinct items to blocks, each exceeding ``block_bytes`` by less than one item."""
    items = (
        benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
        .filter("text != ''")
        .distinct()
        .withColumn("place", xxhash64("item_id", "text"))
    )
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    running_totals = SlicedOrder.fit(items, [], ["place"]).running_sum(
        items, item_bytes, "bytes"
    )
    return running_totals.select(
        "item_id", "text", expr(f"(bytes - 1) div {block_bytes} AS block")
    )


def _scan(texts: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    indexes = PortableBroadcast(
        texts.sparkSession, _build_indexes(items.toArrow(), window_words)
    )
    try:
        return store(
            texts.mapInArrow(partial(_find_hits, indexes=indexes), _SCAN_SCHEMA), "hits"
        )
    finally:
        indexes.destroy()


def _covered_length(hits: Column) -> Column:
    """Return the length of the union of the ranges in ``hits``, which must be sorted by start."""

    def make_state(count: Column, max_end: Column) -> Column:
        return struct(
            count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        max_end = greatest(acc["reach"], hit["end"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reach"], hit["start"]), max_end
        )

    return aggregate(hits, make_state(lit(0), lit(0)), merge_hit)["words"]


def _tokenize_words(texts: pa.Array) -> WordTokens:
    return WordTokens(pc.ascii_lower(texts), _SEPARATORS)


class _ItemIndex:
    """Sorted fingerprint index for benchmark items that share a window size."""

    def __init__(self, items: pa.Table, window: int):
        self.window, self.gram = window, (window + 1) // 2
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _tokenize_words(items["text"].combine_chunks())
        fingerprints = winnow(self.words, self.window, self.gram)
        sort_indices = np.argsort(fingerprints.value)
        self.values = fingerprints.value[sort_indices]
        self.positions = fingerprints.position[sort_indices]

    def hits(self, words: WordTokens) -> pa.Table:
        """Return the maximal word ranges covered by matching windows, per text and item."""
        fingerprints = winnow(words, self.window, self.gram)
        fingerprints = fingerprints.select(np.argsort(fingerprints.value))
        low, high = (
            np.searchsorted(self.values, fingerprints.value, side)
            for side in ("left", "right")
        )
        merged_spans = np.empty((3, 0), np.int64)
        for chunk in slice_by_size(high - low, _PAIRS_PER_BATCH):
            doc_pos = np.repeat(fingerprints.position[chunk], high[chunk] - low[chunk])
            spans = self._extend(
                words, doc_pos, self.positions[spread(low[chunk], high[chunk])]
            )
            merged_spans = np.stack(merge_ranges(*np.hstack([merged_spans, spans])))
        rows, items = np.divmod(merged_spans[0], len(self.item_ids))
        starts, ends = merged_spans[1:] - words.bounds[rows]
        item_ids = self.item_ids.take(items)
        return pa.table(
            {"row": rows, "start": starts, "end": ends, "item_id": item_ids}
        )

    def _extend(
        self, words: WordTokens, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Extend k-gram matches within their enclosing windows; drop spans shorter than a window."""
        rows = words.text_of(doc_pos)
        items = self.words.text_of(item_pos)
        max_left = np.minimum(
            doc_pos - words.bounds[rows], item_pos - self.words.bounds[items]
        )
        max_right = np.minimum(
            words.bounds[rows + 1] - doc_pos, self.words.bounds[items + 1] - item_pos
        )

        def count_matching_words(offsets: range, limits: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(doc_pos), np.int64)
            active = np.arange(len(doc_pos))
            for offset in offsets:
                active = active[counts[active] < limits[active]]
                is_match = pc.equal(
                    words.at(doc_pos[active] + offset),
                    self.words.at(item_pos[active] + offset),
                )
                active = active[is_match.to_numpy(zero_copy_only=False)]
                counts[active] += 1
            return counts

        starts = doc_pos - count_matching_words(
            range(-1, self.gram - self.window - 1, -1), max_left
        )
        ends = doc_pos + count_matching_words(range(self.window), max_right)
        spans = np.stack([rows * len(self.item_ids) + items, starts, ends])
        return spans[:, ends - starts >= self.window]


def _build_indexes(items: pa.Table, window_words: int) -> list[_ItemIndex]:
    item_windows = np.minimum(
        np.diff(_tokenize_words(items["text"].combine_chunks()).bounds), window_words
    )
    distinct_windows = sorted({window_words, *item_windows.tolist()} - {0})
    return [
        _ItemIndex(items.filter(item_windows == window), window)
        for window in distinct_windows
    ]


def _find_hits(
    batches: Iterator[pa.RecordBatch], indexes: PortableBroadcast
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        words = _tokenize_words(batch["text"])
        hit_table = pa.concat_tables(
            index.hits(words) for index in indexes.value
        ).sort_by("row")
        fields = {
            name: hit_table[name].combine_chunks()
            for name in ("start", "end", "item_id")
        }
        hits = build_list_array(hit_table["row"].to_numpy(), len(batch), **fields)
        keys = {name: batch[name] for name in KEY_COLUMNS}
        yield pa.record_batch(keys | {"n_words": np.diff(words.bounds), "hits": hits})
