"""Wall-clock date and time arithmetic that is independent of the session time zone.

`timestamp_diff`, `date_trunc` and `unix_micros` all convert through the session time zone, so they are
affected by daylight saving time gaps. Subtracting two `timestamp_ntz` values is not.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECONDS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to `end`, rather than calendar day boundaries."""
    return F.extract(F.lit("DAY"), end - start)


def interval_to_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds without losing precision."""
    return (interval.cast("decimal(19,6)") * MICROSECONDS_PER_SECOND).cast("long")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def ceil_to_date(timestamp: Column) -> Column:
    """Return the date of the first midnight at or after `timestamp`."""
    day = timestamp.cast("date")
    return F.date_add(day, (timestamp > day.cast("timestamp_ntz")).cast("int"))


def date_parts(timestamp: Column | str) -> list[Column]:
    """Extract the `year`, `month` and `day` columns."""
    return [
        F.year(timestamp).alias("year"),
        F.month(timestamp).alias("month"),
        F.dayofmonth(timestamp).alias("day"),
    ]


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by 1."""
    return year * 12 + month - 1


def first_of_month(month_index: Column) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )


def date_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )
