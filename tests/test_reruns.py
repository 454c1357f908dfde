"""Reruns are detected by a fingerprint of the row contents."""

from quoteloom.plans.enrichment import routed_sinks
from quoteloom.sources.datasets import compute_fingerprint


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint_rows(*rows) -> str:
        return compute_fingerprint(
            spark.createDataFrame(rows, "trade_time long, leverage double")
        )

    assert fingerprint_rows((1, 2.0), (3, None)) == fingerprint_rows(
        (3, None), (1, 2.0)
    )
    assert (
        len(
            {
                fingerprint_rows((0, None)),
                fingerprint_rows((None, 0.0)),
                fingerprint_rows((0, None), (0, None)),
            }
        )
        == 3
    )


def test_rerun_does_not_duplicate_rows_for_parquet_readers(
    spark, sample_dir, rough_dir, tmp_path
):
    counts = [routed_sinks(spark, sample_dir, str(tmp_path)).count() for _ in range(2)]
    assert counts == [spark.read.parquet(f"{tmp_path}/routed").count()] * 2
    assert len(list(tmp_path.glob("*/version=*"))) == 2

    other_log_df = spark.read.parquet(f"{rough_dir}/quote_log.parquet")
    expected = other_log_df.filter(
        "record_key IS NOT NULL AND trade_value IS NOT NULL"
    ).count()
    assert (
        routed_sinks(spark, rough_dir, str(tmp_path)).count() == expected != counts[0]
    )
