"""Shared corpus fixtures for the operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    return corpora.write_corpus(
        folder,
        corpora.build_edge_case_texts().items(),
        corpora.EDGE_CASE_BENCHMARK_ITEMS,
    )


@pytest.fixture(params=["sample", "awkward"])
def corpus_dir(request) -> str:
    """Provide the sample corpus, then the edge-case corpus with auto-broadcast joins disabled."""
    if request.param == "awkward":
        request.getfixturevalue("set_option")(
            "spark.sql.autoBroadcastJoinThreshold", -1
        )
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def odd_text() -> str:
    # The token is a fake credential for testing.
    return f"{corpora.generate_prose('odd')}\nReleased under the MIT License.\ntoken=9fQ2xL7w"


@pytest.fixture
def odd_docs(spark, odd_text) -> DataFrame:
    """Documents with a duplicate row, two texts sharing an ID, nulls, and conflicting columns."""
    rows = [
        (1, odd_text),
        (1, odd_text),
        (1, corpora.generate_prose("other")),
        (None, corpora.generate_prose("unnamed"), None, None),
        (2, None),
    ]
    return corpora.with_conflicting_columns(corpora.documents(spark, rows))
