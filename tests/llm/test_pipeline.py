"""Tests that pipeline stages are applied in order. The texts and the credential are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quoteloom.llm.documents import select_distinct_documents, select_keyed_texts
from quoteloom.llm.queries import END_ID, TOKENIZER, read_corpus_table
from quoteloom.llm.staging import store
from quoteloom.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import generate_prose, write_corpus


def test_each_stage_removes_its_target_content(spark, tmp_path):
    clean_texts = {doc_id: generate_prose(doc_id) for doc_id in range(12)}
    dirty_texts = {
        20: " | ".join(generate_prose(20).split()),
        21: None,
        22: clean_texts[3],
        23: clean_texts[4].replace(" ", "\n", 5),
        24: f"{generate_prose(24)} {generate_prose('question', 20)}",
        25: f"{generate_prose(25)} password: 8sK2mQ9x",
    }
    data_dir = write_corpus(
        tmp_path,
        (clean_texts | dirty_texts).items(),
        [(0, generate_prose("question", 20))],
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_staging_tables = set(checkpoint_dir.glob("quoteloom/*"))
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    assert set(checkpoint_dir.glob("quoteloom/*")) == initial_staging_tables

    retained_ids_by_stage = [[22, 23, 24, 25], [24, 25], [25], [25]]
    for (stage_name, _), retained_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, retained_ids_by_stage
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_name}")
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert_rows_equal(
            stage_df.select("doc_id"),
            [(doc_id,) for doc_id in [*clean_texts, *retained_ids]],
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    expected_texts = clean_texts | {25: f"{generate_prose(25)} password: [SECRET]"}
    actual = {
        row.doc_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in packed_df.collect()
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, END_ID]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", [None, 1, 1, 1]),
        ("simhash_dedup", [None, 1, 1, 2]),
        ("decontamination", [1, 1, 1, 2]),
        ("secret_scan", [None, 1, 1, 1, 2]),
        ("packing", [None, 1, 1, 1, 2]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd_docs, awkward_dir, name, doc_ids):
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, odd_docs, awkward_dir
    )
    rows = collect_sorted_rows(result_df)
    assert [row[0] for row in rows] == doc_ids
    if name != "packing":
        assert result_df.dtypes == odd_docs.dtypes
        assert {value for row in rows for value in row[5:]} == {"extra"}


def test_filters_shuffle_texts_at_most_once(spark, awkward_dir, set_option, capsys):
    def count_shuffles(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    docs = read_corpus_table(spark, awkward_dir)
    assert count_shuffles(corpus_pipeline.quality_rules(spark, docs, awkward_dir)) == 0
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    # Expect one shuffle for the texts and one for the join keys.
    assert (
        count_shuffles(
            select_distinct_documents(docs, store(select_keyed_texts(docs), "wanted"))
        )
        == 2
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
