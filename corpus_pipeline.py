"""From raw documents to packed training data, with the operators of ``quoteloom.llm``.

    spark-submit corpus_pipeline.py DATA OUT

Each stage writes Parquet that the next stage reads, so executor loss only recomputes part of one
stage and intermediate outputs can be inspected. All stages except the last preserve their input
columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.decontamination import drop_contaminated
from quoteloom.llm.packing import pack_pieces
from quoteloom.llm.quality import drop_low_quality
from quoteloom.llm.queries import read_corpus_table, build_training_pieces
from quoteloom.llm.secret_scan import find_secrets, redact_secrets
from quoteloom.llm.simhash import drop_near_duplicates
from quoteloom.llm.staging import temporary_tables
from quoteloom.runtime import build_session, new_workspace_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or fail the language check."""
    return drop_low_quality(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, find_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ids and a packed position to each piece. Null text yields one end token."""
    return pack_pieces(build_training_pieces(docs))


PIPELINE_STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, writing one new directory per stage."""
    output_dir = output_dir or new_workspace_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        with temporary_tables():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
