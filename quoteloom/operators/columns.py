"""Column helpers for two patterns that have no shorthand in the DataFrame API."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, explode_outer, expr


def aggregate(grouped: GroupedData, **columns: str) -> DataFrame:
    """Aggregate using keyword arguments that map output column names to SQL expressions."""
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in columns.items()))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse a payload once per reference. A generator blocks this predicate pushdown.
    """
    return df.withColumn(name, value).withColumn(name, explode_outer(array(name)))
