"""Epoch-millisecond arithmetic and ISO-8601 conversion, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    greatest,
    least,
    lit,
    lpad,
    nullif,
    pmod,
    try_subtract,
    unix_millis,
    when,
)

from quoteloom.defaults import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS

FOUR_DIGIT_YEARS_MS = (-377_705_116_800_000, 253_402_300_799_999)
_ISO_INSTANT_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)
_MAX_SAFE_MS = 2**63 - 2**40


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to_window(millis: Column | str, width_ms: Column | int) -> Column:
    """Return the start of the epoch-aligned window containing ``millis``, even before 1970.

    Returns null if the window start underflows a long.
    """
    return try_subtract(millis, pmod(millis, lit(width_ms)))


def window_index(millis: Column | str, width_ms: Column | int) -> Column:
    """Return the epoch-aligned window index of ``millis``, using exact integer arithmetic."""
    return call_function("div", floor_to_window(millis, width_ms), lit(width_ms))


def clamp_time_bound(millis: Column | str) -> Column:
    """Clamp an open-ended time bound so durations can be added without overflowing a long."""
    return greatest(least(_to_column(millis), lit(_MAX_SAFE_MS)), lit(-_MAX_SAFE_MS))


def minutes_before(millis: Column | str, minutes: Column | str) -> Column:
    """Return the start of a lookback interval, using long arithmetic to avoid overflow."""
    return _to_column(millis) - _to_column(minutes).cast("long") * MINUTE_MS


def utc_day(millis: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(window_index(millis, DAY_MS).try_cast("int"))


def utc_hour(millis: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(millis, lit(DAY_MS)) / HOUR_MS).cast("int")


def parse_instant(text: Column) -> Column:
    """Parse a full ISO instant with a zone, truncating to epoch milliseconds; null if invalid."""
    return when(
        text.rlike(_ISO_INSTANT_PATTERN), unix_millis(text.try_cast("timestamp_ltz"))
    )


def format_instant(millis: Column | str) -> Column:
    """ISO text in UTC, such as ``2024-03-05T09:30:00.250Z``; a zero fraction is left out.

    Null beyond the four-digit years, where a time can only mean an open end.
    """

    def format_part(period_ms: int, unit_ms: int, length: int) -> Column:
        units = (pmod(millis, lit(period_ms)) / unit_ms).cast("int")
        return lpad(units.cast("string"), length, "0")

    time_of_day = concat_ws(
        ":",
        format_part(DAY_MS, HOUR_MS, 2),
        format_part(HOUR_MS, MINUTE_MS, 2),
        format_part(MINUTE_MS, SECOND_MS, 2),
    )
    fraction = nullif(format_part(SECOND_MS, 1, 3), lit("000"))
    day = when(
        _to_column(millis).between(*FOUR_DIGIT_YEARS_MS), utc_day(millis).cast("string")
    )
    return concat(day, lit("T"), concat_ws(".", time_of_day, fraction), lit("Z"))
