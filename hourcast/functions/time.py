"""Zone-free hour arithmetic on ``TIMESTAMP_NTZ`` columns.

Event times are wall-clock local time with 24 hours every day.  Every
helper here is built from date differences, date parts and day-time
intervals added to ``TIMESTAMP_NTZ`` values, none of which consult the
session time zone, so a daylight-saving gap or overlap in the session's
zone can never move an event into another hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1900-01-01 was a Monday: hour and week numbers count from it.
EPOCH = "1900-01-01 00:00:00"
EPOCH_DATE = "1900-01-01"


def ntz(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{EPOCH}'")


def _as_int(n) -> Column:
    return (n if isinstance(n, Column) else F.lit(int(n))).cast("int")


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch (the hour bucket as a number)."""
    days = F.datediff(ts.cast("date"), F.lit(EPOCH_DATE).cast("date")).cast("long")
    return days * 24 + F.hour(ts)


def hour_from_index(idx: Column) -> Column:
    """Inverse of :func:`hour_index`."""
    days = F.floor(idx / 24).cast("int")
    hours = (idx - F.floor(idx / 24) * 24).cast("int")
    return _epoch() + F.make_dt_interval(days, hours)


def floor_hour(ts: Column) -> Column:
    """Floors a ``TIMESTAMP_NTZ`` to the hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def add_hours(ts: Column, hours) -> Column:
    """``ts`` shifted by a (possibly negative) number of hours."""
    return ts + F.make_dt_interval(F.lit(0), _as_int(hours))


def add_days(ts: Column, days) -> Column:
    return ts + F.make_dt_interval(_as_int(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds (with fraction) from ``start`` to ``end``."""
    def second_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)

    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86400 + second_of_day(end) - second_of_day(start)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (floored)."""
    return F.floor(seconds_between(start, end) / 60).cast("long")


def week_start_date(ts: Column) -> Column:
    """Date of the Monday on or before ``ts``."""
    d = ts.cast("date")
    return F.date_sub(d, F.weekday(d))


def week_start_ts(ts: Column) -> Column:
    """The Monday 00:00 on or before ``ts``, as ``TIMESTAMP_NTZ``."""
    return week_start_date(ts).cast("timestamp_ntz")


def month_start_date(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")
