"""Date and time expressions.

Dates derived from instants are UTC calendar dates computed from epoch offsets,
so they do not depend on the session time zone.  Wall-clock text such as trip
start times is parsed in the session time zone; the query entry points pin it
to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000

# Trip start and end times: month/day/year hour:minute, no leading zeros needed.
TRIP_TIME_FORMAT = "M/d/yyyy H:mm"


def utc_date_from_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds instant."""
    return F.date_from_unix_date(F.floor(millis / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_year(date: Column) -> Column:
    """Year of the Saturday ending the Sunday-to-Saturday week that contains ``date``."""
    return F.year(F.date_add(date, F.lit(7) - F.dayofweek(date)))


def legacy_week_year_date(date: Column) -> Column:
    """``date`` with its year replaced by its week-based year.

    Older reports formatted dates with a week-year pattern, which moves the last
    days of December into the next year (2015-12-28 printed as 2016-12-28).
    """
    return F.make_date(week_year(date), F.month(date), F.dayofmonth(date))


def parse_trip_time(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` text; null when it does not read so."""
    return F.try_to_timestamp(text, F.lit(TRIP_TIME_FORMAT))
