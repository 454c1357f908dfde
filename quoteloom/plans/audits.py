"""Data quality audits for the input feeds, routing and enrichment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quoteloom.operators import audits
from quoteloom.operators.counts import count_totals
from quoteloom.operators.lateness import count_drops_by_grace_period
from quoteloom.operators.partitions import (
    CANDIDATE_PARTITION_COUNTS,
    compute_partition_loads,
)
from quoteloom.operators.routing import compute_rule_loads
from quoteloom.plans.inputs import read_leverage_log, read_quotes, replay_quote_log
from quoteloom.sources.inputs import read_validated_table, read_table
from quoteloom.streaming.intake import start_resend_filter
from quoteloom.tables.stores import cleaned_quote_log


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of both logs and count invalid records per day."""
    quote_log = read_validated_table(spark, data_dir, "quote_log")
    leverage_log = read_validated_table(spark, data_dir, "leverage_log")
    return audits.audit_log_quality(quote_log, "quote", "trade_value").union(
        audits.audit_log_quality(leverage_log, "leverage", "leverage")
    )


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile routed quotes with window counts per topic and day; late quotes explain the gap."""
    return audits.reconcile_routes(read_quotes(spark, data_dir))


def route_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each routing rule's load on historical quotes and find unused or shadowed rules."""
    totals = count_totals(read_quotes(spark, data_dir))
    return compute_rule_loads(totals, read_table(spark, data_dir, "route_rules"))


def symbol_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with spelling variants, which split counts and cause leverage lookup misses."""
    return audits.find_symbol_variants(
        read_quotes(spark, data_dir), read_leverage_log(spark, data_dir)
    )


def enrichment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes per symbol whose leverage differs between a cold-start replay and a live run."""
    return audits.measure_replay_drift(
        read_quotes(spark, data_dir), read_leverage_log(spark, data_dir)
    )


def leverage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leverage coverage, miss reasons and maximum leverage age per symbol and day."""
    return audits.coverage(
        read_quotes(spark, data_dir), read_leverage_log(spark, data_dir)
    )


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize leverage lookups that found no value at request time, by symbol and cause."""
    lookups = read_table(spark, data_dir, "leverage_lookups")
    return audits.summarize_lookup_misses(lookups, read_leverage_log(spark, data_dir))


def trade_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find window counts that differ when windowing by trade time instead of publish time."""
    return audits.compare_trade_time_windows(read_quotes(spark, data_dir))


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late quotes that each candidate grace period would drop, to help tune it."""
    return count_drops_by_grace_period(read_quotes(spark, data_dir))


def partition_sizing(
    spark: SparkSession,
    data_dir: str,
    partition_counts: Sequence[int] = CANDIDATE_PARTITION_COUNTS,
) -> DataFrame:
    """Simulate partitioning the quote topic by key to help choose a partition count.

    Returns the load and number of late quotes per partition for each candidate count.
    """
    return compute_partition_loads(read_quotes(spark, data_dir), partition_counts)


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into a deduplicated log, dropping redelivered records."""
    replay = replay_quote_log(spark, data_dir)
    deduplicated_log = cleaned_quote_log(spark, f"{replay.output_dir}/cleaned_quotes")
    replay.play(start_resend_filter, deduplicated_log)
    return deduplicated_log.read()
