"""Date helpers. Source dates are yyyyMMdd integers and may not be valid calendar dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    substring,
    try_make_timestamp_ntz,
    unix_seconds,
    weekday,
    when,
)

_SECONDS_PER_DAY = 86_400


def period_year(raw_date: Column) -> Column:
    """Return the first four characters of a raw date as a string, without validating the date."""
    return substring(raw_date.cast("string"), 1, 4)


def parse_date(raw_date: Column) -> Column:
    """Parse an eight-digit yyyyMMdd integer as a proleptic Gregorian date, or null if invalid."""
    year = floor(raw_date / 10_000)
    month = floor(raw_date / 100) % 100
    day = raw_date % 100
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(raw_date.between(10_000_000, 99_999_999), midnight.cast("date"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
