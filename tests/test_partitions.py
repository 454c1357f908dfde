"""Compare partition load metrics with a record-by-record simulation of each partition."""

import struct
from collections import Counter

from quoteloom.defaults import DAY_MS
from quoteloom.plans import audits
from quoteloom.plans.inputs_sql import LOG_CTES
from tests.comparing import assert_rows_equal, fetch_sql_rows


def _murmur2(key: str) -> int:
    def multiply_uint32(value: int) -> int:
        return value * 0x5BD1E995 % 2**32

    data = key.encode()
    aligned_length = len(data) // 4 * 4
    state = 0x9747B28C ^ len(data)
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = multiply_uint32(state) ^ multiply_uint32(
            multiply_uint32(word) ^ multiply_uint32(word) >> 24
        )
    if data[aligned_length:]:
        state = multiply_uint32(state ^ int.from_bytes(data[aligned_length:], "little"))
    state = multiply_uint32(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def test_load_and_stream_time_are_tracked_per_partition(spark, data_dir):
    assert _murmur2("GOOGL") == 282752101
    quotes_sql = (
        f"WITH {LOG_CTES} SELECT symbol, record_ms, start_time FROM quotes ORDER BY seq"
    )
    hashed_rows = [
        (_murmur2(row[0]), *row) for row in fetch_sql_rows(quotes_sql, data_dir)
    ]
    expected = []
    for num_partitions in (1, 3, 12, 48):
        for partition_id in range(num_partitions):
            partition_rows, stream_time, late_count = (
                [row for row in hashed_rows if row[0] % num_partitions == partition_id],
                -(2**62),
                0,
            )
            for _, _, record_ms, start_time in partition_rows:
                late_count += start_time <= stream_time - DAY_MS
                stream_time = max(stream_time, record_ms)
            peak_count = max(
                Counter(row[3] for row in partition_rows).values(), default=0
            )
            expected.append(
                (
                    num_partitions,
                    partition_id,
                    len(partition_rows),
                    len({row[1] for row in partition_rows}),
                    peak_count,
                    late_count,
                )
            )
    assert_rows_equal(audits.partition_sizing(spark, data_dir), expected)
