"""Price validation and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_JSON_NUMBER_PATTERN = r"\A-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_valid_price(value: Column) -> Column:
    """Check that a price is finite and positive, as required for ratios and bars."""
    return (value > 0) & (value < float("inf"))


def parse_price(text: Column) -> Column:
    """Parse a JSON number to the nearest double. Return null on invalid input or overflow."""
    value = text.try_cast("double")
    return when(text.rlike(_JSON_NUMBER_PATTERN) & is_finite(value), value)
