"""Route quotes to output topics by the first case-insensitive match on the full symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from quoteloom.defaults import DEFAULT_TOPIC, ROUTES
from quoteloom.functions.symbols import equals_ignoring_case, fold_case
from quoteloom.operators.joins import lookup_join


def route(
    df: DataFrame,
    routes: Sequence[tuple[str, str]] = ROUTES,
    default_topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Add ``topic`` from a short list of (symbol, topic) pairs. Supports streaming DataFrames."""
    matches = [
        when(equals_ignoring_case(col("symbol"), symbol), topic)
        for symbol, topic in routes
    ]
    return df.withColumn("topic", coalesce(*matches, lit(default_topic)))


def _folded(df: DataFrame) -> DataFrame:
    return df.withColumn("_folded", fold_case(col("symbol")))


def _select_highest_priority_rules(rules: DataFrame) -> DataFrame:
    return (
        _folded(rules)
        .groupBy("_folded")
        .agg(
            F.min("rule_no").alias("rule_no"), min_by("topic", "rule_no").alias("topic")
        )
    )


def route_by_rules(
    quotes: DataFrame, rules: DataFrame, default_topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Add the lowest matching ``rule_no`` and its ``topic`` from a rule table of any size."""
    return lookup_join(
        _folded(quotes), _select_highest_priority_rules(rules), ["_folded"]
    ).select(
        *quotes.columns, "rule_no", coalesce("topic", lit(default_topic)).alias("topic")
    )


def compute_rule_loads(symbol_totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's matched quotes, case variants and routed quotes, noting any shadowing."""
    match_counts = (
        _folded(symbol_totals)
        .groupBy("_folded")
        .agg(
            F.sum("quote_count").alias("matched_quotes"),
            count("*").alias("spelling_count"),
        )
    )
    effective_rules = _select_highest_priority_rules(rules).selectExpr(
        "_folded", "rule_no AS winner"
    )
    return (
        _folded(rules)
        .join(effective_rules.join(match_counts, "_folded", "left"), "_folded")
        .fillna(0, ["matched_quotes", "spelling_count"])
        .selectExpr(
            "rule_no",
            "topic",
            "matched_quotes",
            "spelling_count",
            "nullif(winner, rule_no) AS shadowed_by",
            "if(winner = rule_no, matched_quotes, 0) AS routed_quotes",
        )
    )
