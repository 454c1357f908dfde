"""Tests for deriving totals and live window counts from a single aggregation per batch."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from quoteloom.settings import Settings
from quoteloom.tables.outputs import Outputs
from tests.comparing import assert_rows_equal

_WIDTH_MS, _RETENTION_MS = 10, 50
_QUOTES_SCHEMA = "seq long, symbol string, record_ms long"


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(
        spark, tmp_path, Settings(width_ms=_WIDTH_MS, retention_ms=_RETENTION_MS)
    )


@pytest.mark.parametrize("cuts", [[0, 300], [0, 7, 7, 160, 300]])
def test_batch_counts_match_per_record_processing(spark, outputs, cuts):
    rng = random.Random(0)
    rows = [(seq, rng.choice("AB"), seq - rng.randrange(90)) for seq in range(300)]
    window_counts, stream_time = Counter(), rows[0][2]
    for _, symbol, record_ms in rows:
        stream_time = max(stream_time, record_ms)
        window_start = record_ms - record_ms % _WIDTH_MS
        if stream_time < window_start + _RETENTION_MS:
            window_counts[symbol, window_start] += 1

    for batch_id, (start, end) in enumerate(zip(cuts, cuts[1:])):
        outputs.count(spark.createDataFrame(rows[start:end], _QUOTES_SCHEMA), batch_id)

    assert 0 < window_counts.total() < len(rows)
    assert_rows_equal(
        outputs.totals.published(), Counter(symbol for _, symbol, _ in rows).items()
    )
    assert_rows_equal(
        outputs.windows.published().select("symbol", "start_time", "quote_count"),
        [(*window, count) for window, count in window_counts.items()],
    )


def test_batch_is_scanned_once_when_none_of_its_windows_expire(spark, outputs):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    quotes_df = spark.range(40).select(
        col("id").alias("seq"), lit("A").alias("symbol"), col("id").alias("record_ms")
    )
    outputs.count(quotes_df.mapInArrow(count_rows, _QUOTES_SCHEMA), 0)
    assert rows_read.value == 40
    assert_rows_equal(outputs.totals.read(), [("A", 40)])
    assert_rows_equal(outputs.windows.read().select("quote_count"), [(10,)] * 4)
