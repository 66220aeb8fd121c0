"""Date expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def clean_dates(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_in_dates(day: Column, dates: Collection[date]) -> Column:
    """Check whether ``day`` is in ``dates``. Dates are passed to Spark as strings, as years before 1000 require."""
    return day.isin(
        [lit(target_date.isoformat()).cast("date") for target_date in dates]
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the date's week."""
    return date_sub(day, weekday(day))


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def is_in_utc_dates(instant: Column, dates: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of the UTC dates. The range filter enables Parquet predicate pushdown."""
    if not dates:
        return lit(False)
    time_range = datetime.combine(min(dates), time.min, UTC), datetime.combine(
        max(dates), time.max, UTC
    )
    return instant.between(*time_range) & is_in_dates(utc_date(instant), dates)
