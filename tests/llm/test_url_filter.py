"""Tests for URL rules and language model predictions on unseen URLs. All sites are fictional."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from quoteloom.llm import queries, url_filter
from quoteloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import PAGES_SCHEMA, stored_rows, with_conflicting_columns

_TOPICS = {
    ALLOW: "library science museum garden history recipes weather school".split(),
    BLOCK: "casino jackpot pills xxx winbig crypto4u fastcash bet365".split(),
}


def _generate_labelled_urls(
    seed: int, count: int, noise: float = 0.1
) -> list[tuple[str, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        label, flipped_label = rng.sample(list(_TOPICS), 2)
        host_prefix, host_suffix, path_segment = rng.choices(_TOPICS[label], k=3)
        url = f"https://{host_prefix}-{host_suffix}.example/{path_segment}/{rng.randrange(10**4)}"
        rows.append((url, flipped_label if rng.random() < noise else label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_df(spark, _generate_labelled_urls(1, 10_000), "url string, verdict string")
    )


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://badexample.org/en/12": ("badexample.org", "/en/12", "org/", ALLOW),
        "x://example.org/en/12://c/": (
            "example.org",
            "/en/12://c/",
            "example.org/en/1",
            BLOCK,
        ),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://example.org:80/": ("example.org:80", "/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        make_df(spark, enumerate(cases), PAGES_SCHEMA), queries.URL_RULES
    ).drop("url")
    assert_rows_equal(
        result_df, [(page_id, *case) for page_id, case in enumerate(cases.values())]
    )


def test_every_page_uses_rule_verdict_or_falls_back_to_model(spark, larger_sample_dir):
    urls = dict(stored_rows(larger_sample_dir, "pages", "page_id", "url"))
    rows = queries.url_filter(spark, larger_sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        assert (
            row.host + row.path
            == re.split("[?#]", urls[row.page_id].partition("://")[2])[0]
        )
        model_verdict = BLOCK if row.block_probability > 0.5 else ALLOW
        assert row.verdict == rule_verdicts.get(row.rule, model_verdict)


def test_model_is_accurate_and_calibrated_on_unseen_urls(spark, model):
    urls, labels = zip(*_generate_labelled_urls(2, 500, noise=0))
    predictions = sorted(
        filter_urls(make_df(spark, enumerate(urls), PAGES_SCHEMA), [], model).collect()
    )
    assert (
        np.mean([row.verdict == label for row, label in zip(predictions, labels)])
        > 0.98
    )
    # 10% of the training labels were flipped, so a calibrated model should be about 90% confident.
    assert np.mean(
        [abs(row.block_probability - 0.5) for row in predictions]
    ) == pytest.approx(0.4, 0.1)


@pytest.mark.parametrize("context", [b"", b"https://cas", b"\xff never seen"])
def test_next_byte_distribution_is_valid_for_any_context(model, context):
    continuations = pa.array(
        [context + bytes([value]) for value in range(256)] + [context]
    )
    row_indices, probabilities = model.markov.probabilities(continuations)
    next_byte_probs = probabilities[
        np.searchsorted(row_indices, np.arange(257)) + len(context)
    ]
    assert next_byte_probs.min() > 0 and next_byte_probs.sum(axis=0) == pytest.approx(
        [1, 1]
    )


@pytest.mark.parametrize("max_ngrams", [0, 2000])
def test_rare_host_predictions_are_independent_of_broadcast_limit(
    spark, monkeypatch, max_ngrams
):
    monkeypatch.setattr(url_filter, "_BYTES_AT_ONCE", 2000)
    rng = random.Random(3)
    names = ("".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(200))
    sites = {f"https://{name}.example/": rng.choice([ALLOW, BLOCK]) for name in names}
    labelled_urls = [
        (f"{site}{page}", verdict)
        for site, verdict in sites.items()
        for page in range(6)
    ]
    train_df = make_df(spark, labelled_urls, "url string, verdict string")
    full_model = fit_url_model(train_df)
    split_model = fit_url_model(train_df, max_ngrams=max_ngrams)
    assert len(split_model.markov.grams) <= max_ngrams < len(full_model.markov.grams)

    def get_validated_verdicts(urls: list[str | None]) -> list[str]:
        pages_df = make_df(spark, enumerate(urls), PAGES_SCHEMA)
        actual, expected = (
            sorted(filter_urls(pages_df, [], url_model).collect())
            for url_model in (split_model, full_model)
        )
        assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
        np.testing.assert_allclose(
            [row[-2:] for row in actual], [row[-2:] for row in expected]
        )
        return [row.verdict for row in actual]

    edge_case_urls = [None, "", "://", "://", "http://É.example/" + "x" * 5000]
    assert get_validated_verdicts([f"{site}new" for site in sites] + edge_case_urls)[
        : len(sites)
    ] == [*sites.values()]
    # This URL matches no n-grams in the model's non-broadcast tail.
    assert len(get_validated_verdicts(["ÉÉ"])) == 1
    assert get_validated_verdicts([]) == []


def test_edge_case_pages_are_allowed_without_training_data(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "http://a.net/" + "x" * 300_000),
        (3, "://"),
        (3, "://"),
    ]
    result_df = filter_urls(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), queries.URL_RULES
    )
    assert (
        collect_sorted_rows(result_df.select("rule", "verdict", "score"))
        == [(None, ALLOW, 0.0)] * 5
    )
