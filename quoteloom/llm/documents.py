"""Document keys and helpers for joining results back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY_COLUMNS = ["doc_id", "text_hash"]
KEY_SCHEMA = "doc_id long, text_hash long"


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _key_exprs() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(_text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``text`` (nulls replaced with empty strings) and ``extra_cols``."""
    return docs.select(*_key_exprs(), _text_or_empty().alias("text"), *extra_cols)


def _key_struct(*key_cols: Column | str) -> Column:
    """Build a null-safe join key. Null struct fields compare equal, so null IDs still match.

    Using the same type on both sides avoids a cast in the join, so it can reuse a partitioning.
    """
    return struct(*key_cols).cast(f"struct<{KEY_SCHEMA}>").alias("document")


def _nest_key_columns(df: DataFrame) -> DataFrame:
    return df.select(_key_struct(*KEY_COLUMNS), *df.drop(*KEY_COLUMNS).columns)


def join_results(keyed_docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per document, on the document key."""
    joined = _nest_key_columns(keyed_docs).join(
        _nest_key_columns(results), "document", "left"
    )
    return joined.select("document.*", *joined.columns[1:])


def _nest_rows(docs: DataFrame) -> DataFrame:
    return docs.select(_key_struct(*_key_exprs()), struct("*").alias("row"))


def join_rows(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` to input rows, nested in a ``row`` struct to avoid column name collisions."""
    return _nest_rows(docs).join(_nest_key_columns(results), "document", how)


def select_distinct_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per key in ``keys_to_keep``, which must be distinct."""
    deduplicated = _nest_rows(docs).dropDuplicates(["document"])
    return deduplicated.join(
        _nest_key_columns(keys_to_keep.select(*KEY_COLUMNS)), "document"
    ).select("row.*")


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose key is in ``keys_to_drop``, leaving other rows unchanged."""
    return join_rows(docs, keys_to_drop.select(*KEY_COLUMNS), "left_anti").select(
        "row.*"
    )
