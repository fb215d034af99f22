"""Wall-clock date arithmetic.

Timestamps are timezone-naive and every day has 24 hours. This module avoids `timestamp_diff` and
`date_trunc`, which use the session time zone and are therefore affected by DST transitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    expr,
    extract,
    lit,
    make_date,
    sign,
    trunc,
    when,
    year,
)

from wardstar.functions.numbers import integer_divide


def wall_clock(moment: datetime) -> Column:
    """Return `moment` as a `timestamp_ntz` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return expr(f"INTERVAL {count:d} DAYS")


def timestamp_resolution() -> Column:
    """Return the smallest timestamp increment, used to make an exclusive bound inclusive."""
    return expr("INTERVAL 1 MICROSECOND")


def date_key(moment: Column | str) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD key."""
    return year(moment) * 10000 + F.month(moment) * 100 + dayofmonth(moment)


def month_from_date_key(key: Column | str) -> Column:
    """Return the first day of the month for a YYYYMMDD key, or null if the key is not positive."""
    month = make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, lit(1)
    )
    return when(sign(key) > 0, month)


def period_start(moment: Column, unit: str) -> Column:
    """Truncate `moment` to the first day of its 'month', 'quarter' or 'year'."""
    return trunc(moment.cast("date"), unit)


def ceil_to_day(moment: Column) -> Column:
    """Round `moment` up to a date; a timestamp at exactly midnight keeps its date."""
    return date_add((moment - timestamp_resolution()).cast("date"), 1)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the hours from `start` to `end`, rounded half away from zero to two decimal places."""
    seconds = (end - start).cast("decimal(18,6)")
    return F.round(seconds / 3600, 2).cast("decimal(10,2)")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, rather than calendar days, from `start` to `end`."""
    return extract(lit("DAY"), end - start)


def completed_years(birth_date: Column, moment: Column) -> Column:
    """Return the whole years from midnight on `birth_date` to `moment`.

    Negative ages are truncated toward zero. A 29 February birthday falls on 1 March in non-leap
    years.
    """
    # YYYYMMDD keys differ by 10000 per year. Doubling the difference lets the time of day count as
    # half a step, which only matters when `birth_date` is after `moment`.
    past_midnight = (moment > moment.cast("date")).cast("int")
    scaled_diff = (date_key(moment) - date_key(birth_date)) * 2 + past_midnight
    return integer_divide(scaled_diff, 20000).cast("int")
