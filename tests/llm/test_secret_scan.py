"""Tests for secret detection, owner-based classification and redaction. All credentials are fake."""

import pytest

from quoteloom.llm import queries
from quoteloom.llm.secret_scan import find_secrets, redact_secrets
from tests.building import make_df
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, read_document_texts, write_corpus

_DOCS_EXAMPLE_SECRET = "Mq7ZtR2vKx9LwP4sNj8HyB3g"
_SINGLE_OWNER_SECRET = "Tz5WkQ8nRy2VxM6pLs9GhJ4u"


@pytest.mark.parametrize("corpus", ["larger_sample_dir", "awkward_dir"])
def test_base_spans_match_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    rows = collect_sorted_rows(queries.secret_scan(spark, corpus_dir))
    assert [row[:5] for row in rows] == sorted(
        brute_force.base_secrets(read_document_texts(corpus_dir))
    )
    for *_, digest, spans, _, _ in rows:
        base_spans = [
            span
            for span in spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert brute_force.sha256(",".join(base_spans)) == digest
    assert any(row[1] for row in rows)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    text = f'é𝒜 Token = "{"0a1b" * 6}" passwd:short'
    [row] = queries.secret_scan(spark, write_corpus(tmp_path, [(1, text)])).collect()
    expected_spans = "assign:3:36,hex:12:36"
    assert row[:6] == (1, 1, 0, 1, brute_force.sha256(expected_spans), expected_spans)


def test_owner_and_repo_counts_distinguish_examples_from_live_credentials(spark):
    files = [
        *((f"see {_DOCS_EXAMPLE_SECRET}", f"repo{n}", f"owner{n}") for n in range(5)),
        *(("password=hunter22", f"repo{n}", f"owner{n}") for n in range(5)),
        *(
            (f"use {_SINGLE_OWNER_SECRET}", f"service{n}", "acme" if n else None)
            for n in range(9)
        ),
        *(("db://me:s3cr3tPw@host", "shared", f"owner{n}") for n in range(5)),
        ("Bearer your_token_goes_here_42", "docs", "acme"),
    ]
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    docs = make_df(spark, rows, "doc_id long, text string, repo string, account string")
    secrets_df = find_secrets(docs, repository="repo", owner="account")
    assert_rows_equal(
        secrets_df.groupBy(
            "kind", "n_repositories", "n_owners", "verdict", "reported"
        ).count(),
        [
            ("random", 5, 5, "example", False, 5),
            ("assign", 5, 5, "example", True, 5),
            ("random", 9, 1, "live", True, 9),
            ("url_password", 1, 5, "live", True, 5),
            ("bearer", 1, 1, "placeholder", False, 1),
        ],
    )


def test_redacts_overlapping_secrets_once_and_preserves_other_content(spark):
    cases = {
        f'é𝒜 token = "{"0a1b" * 8}" é {_SINGLE_OWNER_SECRET}': 'é𝒜 token = "[SECRET]" é [SECRET]',
        f"AKIA{'Q7' * 8} secret=ab.{'0a1b' * 6}.cd!": "[SECRET] secret=[SECRET]!",
        "pneumonoultramicroscopicsilicovolcanoconiosis token=short": None,
        "": None,
        None: None,
    }
    docs = documents(spark, enumerate(cases))
    redacted_df = redact_secrets(docs, find_secrets(docs))
    assert redacted_df.dtypes == docs.dtypes
    expected = [redacted_text or text for text, redacted_text in cases.items()]
    assert_rows_equal(
        redacted_df, collect_sorted_rows(documents(spark, enumerate(expected)))
    )
