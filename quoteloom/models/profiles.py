"""Quote counts by hour of day, used as input to the trading activity models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from quoteloom.functions.times import utc_hour

HOURS_PER_DAY = 24


def hourly_array(template: str) -> Column:
    """Build an array column by expanding a SQL template for each value of ``{hour}``."""
    return expr(
        f"array({', '.join(template.format(hour=hour) for hour in range(HOURS_PER_DAY))})"
    )


def hourly_counts(quotes: DataFrame, *keys: Column | str) -> DataFrame:
    """Return each group's total ``quote_count`` and its ``counts`` for the 24 UTC hours."""
    return (
        quotes.withColumn("hour", utc_hour("record_ms"))
        .groupBy(*keys)
        .agg(
            count("*").alias("quote_count"),
            hourly_array("count_if(hour = {hour})").alias("counts"),
        )
    )
