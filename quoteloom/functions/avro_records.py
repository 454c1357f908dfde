"""Column expressions to encode and decode flat records in Avro's binary format.

Spark's Avro functions require an optional package and do not bound allocations for corrupt lengths.
These functions are vectorized over Arrow batches, processing one field at a time with no row loop.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from quoteloom.records import Field
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Longs are zigzag-encoded varints: seven data bits per byte, plus a high continuation bit.
_VARINT_SHIFTS = np.arange(0, 64, 7, dtype=np.uint64)
_RAW_TYPES = {"string": "binary", "long": "bigint", "double": "double"}


def encode_fields(fields: Sequence[Field]) -> Column:
    """Encode the columns named by ``fields`` in order, canonicalizing NaN values."""
    layout = [(field.kind, field.optional) for field in fields]

    def encode(*columns: pa.Array) -> pa.Array:
        encoded_fields = []
        for (kind, optional), column in zip(layout, columns):
            encoded = _WRITERS[kind](column)
            if optional:
                encoded = pc.binary_join_element_wise(b"\2", encoded, b"").fill_null(
                    b"\0"
                )
            encoded_fields.append(encoded)
        return pc.binary_join_element_wise(*encoded_fields, b"")

    columns = (col(field.column).cast(_RAW_TYPES[field.kind]) for field in fields)
    return arrow_udf(encode, "binary")(*columns)


def decode_fields(
    payload: Column, fields: Sequence[Field], field_count: Column
) -> Column:
    """Decode the first ``field_count`` fields into a struct, or null if truncated or malformed.

    Remaining fields are null and trailing bytes are ignored. Strings are returned as binary.
    """
    layout = [(field.column, field.kind, field.optional) for field in fields]

    def decode(payloads: pa.Array, field_counts: pa.Array) -> pa.Array:
        reader, columns = _AvroBatchReader(payloads), {}
        for index, (name, kind, optional) in enumerate(layout):
            row_mask = field_counts.fill_null(0).to_numpy() > index
            if optional:
                row_mask = reader.read_is_set(row_mask)
            columns[name] = pc.if_else(row_mask, _READERS[kind](reader, row_mask), None)
        return pa.StructArray.from_arrays(
            columns.values(), columns, mask=pa.array(~reader.intact)
        )

    schema = ", ".join(f"{name} {_RAW_TYPES[kind]}" for name, kind, _ in layout)
    return arrow_udf(decode, schema)(payload, field_count)


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _write_long(column: pa.Array) -> pa.Array:
    values = column.fill_null(0).to_numpy().astype(np.int64)
    shifted = ((values << 1) ^ (values >> 63)).view(np.uint64)[
        :, None
    ] >> _VARINT_SHIFTS
    byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
    shifted = shifted[byte_mask]
    data = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    encoded = _build_binary_array(np.append(0, byte_mask.sum(axis=1).cumsum()), data)
    return pc.if_else(column.is_valid(), encoded, None)


def _write_double(column: pa.Array) -> pa.Array:
    return (
        pc.if_else(pc.is_nan(column), np.nan, column)
        .view(pa.binary(8))
        .cast(pa.binary())
    )


def _write_string(column: pa.Array) -> pa.Array:
    length_prefixes = _write_long(pc.binary_length(column))
    return pc.binary_join_element_wise(length_prefixes, column.cast(pa.binary()), b"")


_WRITERS = {"string": _write_string, "long": _write_long, "double": _write_double}


class _AvroBatchReader:
    """Vectorized reader with one cursor per payload. Reads only advance rows in ``row_mask``."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self._data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self._at, self._end = offsets[:-1], offsets[1:]
        self.intact = np.ones(len(payloads), bool)

    def _take(self, row_mask: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Advance ``size`` bytes and return the start offsets. Mark out-of-bounds rows corrupt."""
        self.intact &= ~row_mask | ((size >= 0) & (size <= self._end - self._at))
        start, self._at = self._at, self._at + np.where(row_mask & self.intact, size, 0)
        return start

    def read_long(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        for shift in _VARINT_SHIFTS:
            byte = self._data[self._take(row_mask, 1)] * (row_mask & self.intact)
            zigzag |= (byte & 0x7F).astype(np.uint64) << shift
            row_mask = byte > 0x7F
            if not row_mask.any():
                break
        self.intact &= ~row_mask
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def read_double(self, row_mask: np.ndarray) -> np.ndarray:
        return (
            self._data[self._take(row_mask, 8)[:, None] + np.arange(8)]
            .view("<f8")
            .ravel()
        )

    def read_string(self, row_mask: np.ndarray) -> pa.Array:
        start = self._take(row_mask, self.read_long(row_mask))
        strings_and_gaps = _build_binary_array(
            np.column_stack([start, self._at]).ravel(), self._data
        )
        return strings_and_gaps.take(np.arange(0, len(strings_and_gaps), 2))

    def read_is_set(self, row_mask: np.ndarray) -> np.ndarray:
        """Read the branch index of a nullable union and return a mask of non-null rows."""
        branch = self.read_long(row_mask)
        self.intact &= (branch == 0) | (branch == 1)
        return branch == 1


_READERS = {
    "string": _AvroBatchReader.read_string,
    "long": _AvroBatchReader.read_long,
    "double": _AvroBatchReader.read_double,
}
