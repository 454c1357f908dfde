"""Tests shared across queries: empty input, native execution plans and SQL equivalence."""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from quoteloom.llm import queries, queries_sql
from quoteloom.sources.inputs import table_path
from tests.comparing import assert_rows_equal
from tests.llm.corpora import write_corpus

_NATIVE_QUERIES = [
    queries.quality_rules,
    queries.sharding,
    queries.license_scan,
    queries.secret_scan,
]
_PYTHON_UDF_QUERIES = [
    *(queries.packing, queries.suffix_dedup, queries.url_filter),
    *(queries.simhash_dedup, queries.decontamination, queries.substring_dedup),
]


@pytest.mark.parametrize("query", _NATIVE_QUERIES + _PYTHON_UDF_QUERIES)
def test_empty_input_returns_no_rows_and_uses_scalable_plans(
    spark, tmp_path, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, write_corpus(tmp_path, [])).write.parquet(f"{tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").isEmpty()
    plans = capsys.readouterr().out
    assert (
        "Cartesian" not in plans
        and "NestedLoop" not in plans
        and "BatchEvalPython" not in plans
    )
    if query in _NATIVE_QUERIES:
        assert not any(
            keyword in plans for keyword in ("Python", "Pandas", "Arrow", "RDD")
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.decontamination, queries_sql.DECONTAMINATION_SQL),
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["decontamination", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, awkward_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(awkward_dir, table)}'"
            )
        assert_rows_equal(query(spark, awkward_dir), connection.sql(sql).fetchall())
