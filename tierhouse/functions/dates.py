"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def parse_date(value: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid values."""
    text = value.cast("string")
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def year_month(day: Column | str) -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return date_format(day, "yyyy-MM")


def date_key(day: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Convert a collected timestamp back to a literal, exact to the microsecond.

    ``lit`` would convert it through Java's legacy calendar, which shifts early sentinel dates
    such as 0001-01-01 by days. Filters on this literal are still pushed down to the scan.
    """
    micros = (
        None if timestamp is None else (timestamp - _EPOCH) // timedelta(microseconds=1)
    )
    return timestamp_micros(lit(micros).cast("bigint"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def count_hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the hour boundaries crossed from ``start`` to ``end``, e.g. 1 for 10:59 to 11:01."""
    start_hour, end_hour = (
        floor(unix_seconds(ts) / _SECONDS_PER_HOUR) for ts in (start, end)
    )
    return end_hour - start_hour


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
