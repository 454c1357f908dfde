"""NumPy and Arrow helpers for tasks that process a batch of texts as one flat array.

All ranges are half-open: ``[start, end)``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

CHUNK_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate them in order."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping ranges to a mask that is true inside them."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the interleaved starts and ends of the maximal runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(starts, ends)`` for the maximal runs of true values."""
    boundaries = find_run_boundaries(mask)
    return boundaries[::2], boundaries[1::2]


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges per group. Results are sorted by group, then start."""
    by_start = np.lexsort((starts, group_ids))
    by_end = np.lexsort((ends, group_ids))
    group_ids = group_ids[by_start]
    starts = starts[by_start]
    ends = ends[by_end]
    is_start = changes(group_ids)
    is_start[1:] |= starts[1:] > ends[:-1]
    return group_ids[is_start], starts[is_start], ends[np.roll(is_start, -1)]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that each fit in ``limit``, excluding their last item."""
    boundaries = [
        *np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit)),
        len(sizes),
    ]
    return map(slice, boundaries[:-1], boundaries[1:])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column``, which must be non-null."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``column`` to about ``target_rows`` without splitting a group."""
    pending = []
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(changes(batch[column].to_numpy()))
        split_points = group_starts[changes(group_starts // target_rows)]
        for start, end in zip(split_points[:-1], split_points[1:]):
            yield batch[start:end]
        pending = [batch[split_points[-1] :]]
    yield from pending


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte offsets of ``texts``, which must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs of ``fields`` into ``num_rows`` lists by ``row_indices``, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
