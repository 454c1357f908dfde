"""Pure-Python reference implementation of the topics' Avro record encoding."""

import io
import math
import struct


def long_bytes(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([128 + low_bits])
    return encoded + bytes([zigzag])


def double_bytes(value: float) -> bytes:
    return struct.pack("<d", math.nan if math.isnan(value) else value)


def encode_string(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return long_bytes(len(data)) + data


def optional(encoder, value) -> bytes:
    return long_bytes(0) if value is None else long_bytes(1) + encoder(value)


def encode_header(schema_id: int) -> bytes:
    return struct.pack(">BI", 0, schema_id)


def encode_quote(
    schema_id: int, symbol: str | bytes, value: float, trade_time: int | None
) -> bytes:
    payload = encode_header(schema_id) + encode_string(symbol) + double_bytes(value)
    return payload if schema_id == 1 else payload + optional(long_bytes, trade_time)


def _read(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise ValueError("cut short")
    return data


def _read_long(stream: io.BytesIO) -> int:
    zigzag = 0
    for byte_index in range(10):
        has_more, low_bits = divmod(_read(stream, 1)[0], 128)
        zigzag = (zigzag + low_bits * 128**byte_index) % 2**64
        if not has_more:
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("too long")


def decode_quote(payload: bytes | None) -> tuple:
    """Decode a payload into (status, symbol, trade_value, trade_time)."""
    null_fields = (None, None, None)
    if payload is None:
        return "no_payload", *null_fields
    if len(payload) < 5 or payload[0] != 0:
        return "bad_header", *null_fields
    if payload[:5] not in (encode_header(1), encode_header(2)):
        return "unknown_schema", *null_fields
    stream = io.BytesIO(payload[5:])
    try:
        symbol = _read(stream, _read_long(stream)).decode(errors="replace")
        (value,) = struct.unpack("<d", _read(stream, 8))
        union_index = _read_long(stream) if payload[:5] == encode_header(2) else 0
        if union_index not in (0, 1):
            raise ValueError("no such branch")
        return "ok", symbol, value, _read_long(stream) if union_index else None
    except ValueError:
        return "bad_record", *null_fields
