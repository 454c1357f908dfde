"""String and array column expressions shared by several operators."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# In Spark regexes, whitespace is space plus the five ASCII controls from tab to carriage return.
WORD_PATTERN = r"\S+"


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the given capture group from all non-overlapping matches, left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but is equivalent only for pure ASCII text."""
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even inside a higher-order function."""
    return transform(array(value), body)[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested constant from one literal, whereas ``F.array`` needs one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def constant_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a small DataFrame of constant rows without running Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
