"""Calendar expressions: buckets, parts, elapsed time, relative bounds, seasons.

Conventions: UTC; weeks start on Monday; day and coarser buckets are dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_GRAINS = {"week": "week", "month": "month", "quarter": "quarter", "year": "year"}
_TIME_GRAINS = {"second", "minute", "hour"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(c: Column | str, grain: str) -> Column:
    """Truncate a date or timestamp to ``grain``.

    ``second``/``minute``/``hour`` keep a timestamp; ``day`` and coarser return the bucket's first
    date. Filter on the raw column rather than on a bucket: a filter on ``trunc(c)`` cannot be pushed
    into the Parquet scan.
    """
    c = _col(c)
    grain = grain.lower()
    if grain in _TIME_GRAINS:
        return F.date_trunc(grain, c)
    if grain == "day":
        return F.to_date(c)
    if grain in _DATE_GRAINS:
        return F.trunc(F.to_date(c), _DATE_GRAINS[grain])
    raise ValueError(f"unknown time grain {grain!r}")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar parts: year, month, day, hour, minute, second, weekday number (Sunday = 1) and the
    lower-case English weekday name."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "second": F.second(c),
        "day_of_week_number": F.dayofweek(c),
        "day_of_week": F.lower(F.date_format(c, "EEEE")),
    }


def is_round_time(c: Column | str) -> Column:
    """True when the time of day is exactly 00:00:00 or 12:00:00 with no fraction: a sign that a
    date-only value was stored as a timestamp."""
    micros_of_day = F.unix_micros(_col(c).cast("timestamp")) % F.lit(86_400_000_000)
    return micros_of_day.isin(0, 43_200_000_000)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def months_between_buckets(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months between the months of ``start`` and ``end`` (31 Jan to 1 Feb is 1)."""
    s, e = F.to_date(_col(start)), F.to_date(_col(end))
    return ((F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds (truncated) from ``start`` to ``end``; null if either is null."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return (micros / F.lit(1_000_000)).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed hours, rounded down, from ``start`` to ``end``."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return F.floor(micros / F.lit(3_600_000_000)).cast("long")


def align_year(c: Column | str, year: int | Column) -> Column:
    """Move a timestamp into ``year`` keeping month, day and time of day (29 Feb becomes 28 Feb)."""
    c = _col(c)
    target = year if isinstance(year, Column) else F.lit(year)
    return c + F.make_ym_interval(target - F.year(c), F.lit(0))


_UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")


def relative_bound(as_of: dt.datetime | dt.date, offset: int, unit: str,
                   start_of_period: bool = False) -> dt.datetime:
    """A relative filter bound: ``as_of`` plus ``offset`` units, truncated to the unit's start when
    ``start_of_period``. Computed on the driver once, so the filter is a literal that Parquet can
    push down."""
    unit = unit.lower()
    if unit not in _UNITS:
        raise ValueError(f"unknown unit {unit!r}")
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.combine(as_of, dt.time())
    if unit in ("minute", "hour", "day", "week"):
        step = {"minute": dt.timedelta(minutes=1), "hour": dt.timedelta(hours=1),
                "day": dt.timedelta(days=1), "week": dt.timedelta(weeks=1)}[unit]
        t = t + offset * step
    else:
        months = offset * {"month": 1, "quarter": 3, "year": 12}[unit]
        y, m = divmod(t.month - 1 + months, 12)
        year, month = t.year + y, m + 1
        last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
        t = t.replace(year=year, month=month, day=min(t.day, last))
    if start_of_period:
        if unit == "minute":
            t = t.replace(second=0, microsecond=0)
        elif unit == "hour":
            t = t.replace(minute=0, second=0, microsecond=0)
        else:
            t = t.replace(hour=0, minute=0, second=0, microsecond=0)
            if unit == "week":
                t = t - dt.timedelta(days=t.weekday())
            elif unit == "month":
                t = t.replace(day=1)
            elif unit == "quarter":
                t = t.replace(month=(t.month - 1) // 3 * 3 + 1, day=1)
            elif unit == "year":
                t = t.replace(month=1, day=1)
    return t


def season_of(c: Column | str, start_month: int = 10) -> Column:
    """Season year: the year of the latest 1 ``start_month`` on or before the date."""
    d = F.to_date(_col(c))
    return (F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0)).cast("int")


def day_in_season(c: Column | str, start_month: int = 10) -> Column:
    """Day number within the season, the season's first day being 1."""
    d = F.to_date(_col(c))
    return (F.datediff(d, F.make_date(season_of(d, start_month), F.lit(start_month), F.lit(1))) + 1).cast("int")
