"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The method is from Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
The packing plan is built from a histogram of piece lengths, whose size depends only on the sequence
length, so planning time is independent of the piece count. Pieces are assigned to slots by rank.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quoteloom.llm.documents import KEY_COLUMNS
from quoteloom.llm.staging import store
from quoteloom.llm.tokenizing import ID_TYPE
from quoteloom.operators.ordered import SlicedOrder

SEQUENCE_TOKENS = 2048

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout of (length, repeats) ``runs`` shared by ``count`` sequences of ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int, repeats: int = 1) -> "Pattern":
        """Return a pattern for ``count`` sequences with ``repeats`` more pieces of ``length``."""
        runs = Counter(dict(self.runs))
        runs[length] += repeats
        return Pattern(self.used + length * repeats, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign piece lengths, in descending order, to the shortest sequences that can fit them.

    Remaining pieces go into new sequences, each holding as many as fit. Each length adds at most
    two patterns, so the result has at most ``2 * capacity`` patterns.
    """
    empty, patterns = Pattern(0, (), 0), []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - n_assigned)
                )
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, capacity // length)
        if n_full:
            heapq.heappush(patterns, empty.extended(length, n_full, capacity // length))
        if remainder:
            heapq.heappush(patterns, empty.extended(length, 1, remainder))
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokenize_into_pieces``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal
    length are ranked by a hash of their document key and start, in slices to avoid skew on common
    lengths. Duplicate rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns pass through. Empty input returns no rows. Raises ``ValueError``
    if a length is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    numbered = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        "length",
        xxhash64(*KEY_COLUMNS, "start").alias("place"),
        monotonically_increasing_id().alias("piece_no"),
    )
    stored = store(numbered, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(stored.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"{histogram[None]} pieces do not have 1 to {capacity} tokens")
    patterns = shortest_pack_first(histogram, capacity)
    slots = pa.Table.from_pylist(
        [dict(zip(_SLOT_COLUMNS, slot)) for slot in _generate_slots(patterns)],
        pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS),
    )

    # Rank only the lengths, so the token ids are shuffled once, without skew, in the final join.
    lengths = stored.drop("piece")
    n_pieces = sum(histogram.values())
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = SlicedOrder.fit(
        lengths, ["length"], ["place", "piece_no"], n_pieces, min_slices=n_partitions
    )
    assignments = (
        order.running_sum(lengths, lit(1), "rank")
        .join(broadcast(spark.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece_no",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    return stored.join(assignments, "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern run, mapping 1-based piece ranks to sequences and offsets.

    A pattern has fewer than ``sqrt(2 * capacity)`` runs, so this table is small for any corpus.
    """
    sequence_id, assigned_counts = 0, Counter()
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += repeats * pattern.count
            yield length, first_rank, assigned_counts[
                length
            ] + 1, repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.count


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Aggregate ``pack_pieces`` output to one row per sequence, with ``ids`` and piece ``lengths``.

    Each sequence is padded to ``capacity`` with ``pad_id`` unless its length is a power of two,
    which a trainer can batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    pad = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.length").alias("lengths"),
        rpad(ids, (ID_TYPE.itemsize * padded_length).cast("int"), pad).alias("ids"),
    )
