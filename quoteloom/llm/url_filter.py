"""Allow or block URLs using rules, falling back to a pair of n-gram language models.

URLs labelled by the rules are the training data for the allowed and blocked language models. A
holdout set is used to calibrate the models' log-likelihood ratio into a probability.

The models are not pruned. The most frequent contexts (the head) are broadcast. The rest (the tail)
stay in a table that is joined with the n-grams of the URLs being scored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    log2,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from quoteloom.llm.arrays import slice_by_size
from quoteloom.llm.expressions import nested_literal, let, lower_ascii
from quoteloom.llm.markov import (
    DIGIT_BITS,
    MAX_ORDER,
    TwoClassMarkovModel,
    extract_ngrams,
)
from quoteloom.llm.shared_values import PortableBroadcast
from quoteloom.llm.staging import staged, store
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
ORDER = 5
# Maximum number of n-grams to broadcast. Does not affect results.
MAX_NGRAMS = 2**20
FOLDS = 5

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_RULES = "array<struct<verdict string, host string, path string>>"
_COUNTS = "gram long, allowed long, blocked long"
_CLASSES = ["allowed", "blocked"]
_TOTALS = ["allowed_uses", "blocked_uses", "allowed_followers", "blocked_followers"]
_JUDGED = "score double, block_probability double"
_BYTES_AT_ONCE = 2**18
# Scores are bucketed to 0.01 bit. They cannot exceed a few hundred bits, which bounds the histogram.
_SCORE_DIGITS = 2


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The two language models and a calibration curve from ascending scores to block probability.

    ``markov`` holds the head contexts. ``tail`` has one row per remaining context, if any.
    """

    markov: TwoClassMarkovModel
    scores: Sequence[float] = (0.0,)
    probabilities: Sequence[float] = (0.5,)
    tail: DataFrame | None = None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return each page with its ``host``, ``path``, longest matching ``rule`` and ``verdict``."""
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = col("host"), col("path")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    rules_array = nested_literal([rule._asdict() for rule in ranked_rules], _RULES)

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(concat(lit("."), rule["host"]))
        return host_matches & path.startswith(rule["path"])

    return (
        pages.select(
            "page_id",
            url.alias("url"),
            let(regexp_extract(url, _ADDRESS, 1), lower_ascii).alias("host"),
            regexp_extract(url, _ADDRESS, 2).alias("path"),
        )
        .withColumn("rule", get(F.filter(rules_array, matches_rule), 0))
        .withColumns(
            {"rule": concat("rule.host", "rule.path"), "verdict": col("rule.verdict")}
        )
    )


def fit_url_model(
    examples: DataFrame, order: int = ORDER, max_ngrams: int = MAX_NGRAMS
) -> UrlModel:
    """Fit on distinct rows with a ``url`` and ``verdict``, holding out a fifth for calibration.

    N-grams are counted over all training URLs and stored, unpruned, as a regular staging table.
    At most ``max_ngrams`` of them are also held in memory.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = examples.select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    ).dropna()
    is_holdout = pmod(xxhash64("url"), lit(FOLDS)) == 0
    with staged(labelled.distinct(), "url-examples") as urls:
        ngram_counts = (
            urls.filter(~is_holdout)
            .mapInArrow(partial(_count_ngrams, order=order), _COUNTS)
            .groupBy("gram")
            .agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        )
        markov, tail = _split_head_and_tail(
            store(_group_by_context(ngram_counts), "url-counts"), order, max_ngrams
        )
        scored = _with_scores(urls.filter(is_holdout), UrlModel(markov, tail=tail))
        histogram = scored.groupBy(F.round("score", _SCORE_DIGITS)).agg(
            count("*"), count_if("blocked")
        )
        return UrlModel(
            markov,
            *zip(*_fit_isotonic_regression(sorted(histogram.collect()))),
            tail=tail,
        )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Classify each page's ``url``. If ``model`` is omitted, fit one on the rule verdicts.

    Returns one row per input row with ``page_id``, ``host`` (ASCII-lowercased), ``path``, the
    matching ``rule`` or null, the ``verdict``, the ``score`` in bits per byte (higher favours
    blocking), and the calibrated ``block_probability``.

    A null URL, or one without ``://``, has an empty host and path and falls back to the model. Block
    rules win ties between rules of equal length. With no training examples, every URL is allowed.
    Duplicate rows get the same verdict and are deduplicated for training. Other columns are
    ignored, and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    model_verdict = when(
        col("block_probability") > max_block_probability, BLOCK
    ).otherwise(ALLOW)
    scored = _with_scores(rule_results, model or fit_url_model(rule_results))
    return scored.withColumn("verdict", coalesce("verdict", model_verdict)).drop("url")


def _slice_urls(urls: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(urls).to_numpy(), _BYTES_AT_ONCE)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _slice_urls(batch["url"]):
            url_indices, ngrams_by_order = extract_ngrams(batch["url"][chunk], order)
            is_blocked = batch["blocked"][chunk].to_numpy(zero_copy_only=False)[
                url_indices
            ]
            for ngrams in ngrams_by_order:
                unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
                allowed_counts, blocked_counts = (
                    np.bincount(inverse[mask], minlength=len(unique_ngrams))
                    for mask in (~is_blocked, is_blocked)
                )
                yield pa.record_batch(
                    {
                        "gram": unique_ngrams,
                        "allowed": allowed_counts,
                        "blocked": blocked_counts,
                    }
                )


def _group_by_context(ngram_counts: DataFrame) -> DataFrame:
    """Aggregate by ``context`` into totals and a ``grams`` map of counts (at most 257 entries)."""
    entry = struct("gram", struct(*_CLASSES))
    return ngram_counts.groupBy(shiftright("gram", DIGIT_BITS).alias("context")).agg(
        *(F.sum(name).alias(f"{name}_uses") for name in _CLASSES),
        *(count_if(col(name) > 0).alias(f"{name}_followers") for name in _CLASSES),
        map_from_entries(collect_list(entry)).alias("grams"),
    )


def _split_head_and_tail(
    contexts: DataFrame, order: int, max_ngrams: int
) -> tuple[TwoClassMarkovModel, DataFrame | None]:
    """Split at the lowest power-of-two frequency that keeps the head within ``max_ngrams``."""
    frequency_bucket = floor(log2(col("allowed_uses") + col("blocked_uses")))
    bucket_sizes = (
        contexts.groupBy(frequency_bucket).agg(F.sum(F.size("grams"))).collect()
    )
    head, tail, cumulative_size = contexts, None, 0
    for cutoff, size in sorted(bucket_sizes, reverse=True):
        cumulative_size += size
        if cumulative_size > max_ngrams:
            head = contexts.filter(frequency_bucket > cutoff)
            tail = contexts.filter(frequency_bucket <= cutoff)
            break
    entries = head.select(explode("grams").alias("gram", "counts")).select(
        "gram", "counts.*"
    )
    ngrams, *counts = (column.to_numpy() for column in entries.toArrow().columns)
    return TwoClassMarkovModel(ngrams, np.column_stack(counts), order), tail


def _with_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    broadcast_model = PortableBroadcast(
        urls.sparkSession, UrlModel(model.markov, model.scores, model.probabilities)
    )
    if model.tail is not None:
        scored = _score_with_tail(urls, broadcast_model, model.tail)
        return urls.join(scored, "url").select(*urls.columns, *scored.columns[1:])

    @arrow_udf(_JUDGED)
    def score_batch(batch: pa.Array) -> pa.Array:
        model = broadcast_model.value
        ratios = (model.markov.log_ratios(batch[chunk]) for chunk in _slice_urls(batch))
        return _calibrate_scores(np.concatenate([[], *ratios]), model).to_struct_array()

    return urls.withColumn("judged", score_batch("url")).select(
        *urls.columns, "judged.*"
    )


def _score_with_tail(
    urls: DataFrame, head: PortableBroadcast, tail: DataFrame
) -> DataFrame:
    """Score distinct URLs in groups, joining ``tail`` for the n-grams missing from the head.

    Each group holds about ``_BYTES_AT_ONCE`` bytes of URLs and deduplicates its lookups, so task
    memory does not grow with the input, and a skewed host shuffles one row per group and n-gram.
    """

    def find_missing_ngrams(group: pa.Table) -> pa.Table:
        ngrams = head.value.markov.lacking(group["url"].combine_chunks())
        return pa.table(
            {"group": pa.repeat(group["group"][0], len(ngrams)), "gram": ngrams}
        )

    def score_group(group: pa.Table, tail_counts: pa.Table) -> pa.Table:
        model = head.value
        batch = group["url"].combine_chunks()
        sorted_counts = tail_counts.select(["gram", *_CLASSES, *_TOTALS]).sort_by(
            "gram"
        )
        ngrams, *counts = (column.to_numpy() for column in sorted_counts.columns)
        scores = model.markov.log_ratios(batch, (ngrams, np.column_stack(counts)))
        return pa.table(_calibrate_scores(scores, model)).add_column(0, "url", batch)

    n_bytes = urls.agg(F.sum(octet_length("url"))).first()[0] or 0
    group_id = pmod(xxhash64("url", lit("group")), lit(n_bytes // _BYTES_AT_ONCE + 1))
    groups = (
        urls.select("url").distinct().withColumn("group", group_id).groupBy("group")
    )
    ngram_counts = try_element_at("grams", "gram")
    counts = (zeroifnull(ngram_counts[name]).alias(name) for name in _CLASSES)
    tail_counts = (
        groups.applyInArrow(find_missing_ngrams, "group long, gram long")
        .withColumn("context", shiftright("gram", DIGIT_BITS))
        .join(tail.hint("merge"), "context")
        .select("group", "gram", *counts, *_TOTALS)
    )
    return groups.cogroup(tail_counts.groupBy("group")).applyInArrow(
        score_group, f"url string, {_JUDGED}"
    )


def _calibrate_scores(scores: np.ndarray, model: UrlModel) -> pa.RecordBatch:
    probabilities = np.interp(scores, model.scores, model.probabilities)
    return pa.record_batch({"score": scores, "block_probability": probabilities})


def _fit_isotonic_regression(
    histogram: list[tuple[float, int, int]],
) -> list[tuple[float, float]]:
    """Run pool-adjacent-violators on (score, URL count, blocked count) bins sorted by score.

    Returns each pool's mean score and block rate. A pseudocount of 0.5 per class smooths small pools.
    """

    def smoothed_block_rate(pool: np.ndarray) -> float:
        return (pool[2] + 0.5) / (pool[1] + 1)

    pools = []
    for score, url_count, blocked_count in histogram:
        pool = np.array([score * url_count, url_count, blocked_count])
        while pools and smoothed_block_rate(pools[-1]) >= smoothed_block_rate(pool):
            pool += pools.pop()
        pools.append(pool)
    return [(pool[0] / pool[1], smoothed_block_rate(pool)) for pool in pools]
