"""Census dates, half-year windows, residence predicates and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference date for ages, applied to every episode whatever its dates.
DEFAULT_AS_OF = dt.date(2020, 7, 1)


def census_day(year: Column | int) -> Column:
    """1 July of ``year``: the mid-year census date."""
    y = F.lit(year) if isinstance(year, int) else year
    return F.make_date(y, F.lit(7), F.lit(1))


def half_window(year: int, half: int) -> tuple[dt.date, dt.date]:
    """First and last day (both included) of half 1 (January-June) or
    half 2 (July-December) of ``year``."""
    if half == 1:
        return dt.date(year, 1, 1), dt.date(year, 6, 30)
    if half == 2:
        return dt.date(year, 7, 1), dt.date(year, 12, 31)
    raise ValueError(f"half must be 1 or 2, not {half!r}")


def resident_on(start: Column, end: Column, day: Column) -> Column:
    """Snapshot rule: started on or before ``day`` and not yet ended on it.

    An episode ending on ``day`` is not resident that day.
    """
    return (start <= day) & (end.isNull() | (end > day))


def overlaps_window(start: Column, end: Column, first: Column, last: Column) -> Column:
    """Window rule: the episode touches ``[first, last]``, both ends included."""
    return (start <= last) & (end.isNull() | (end >= first))


def age_days(dob: Column, as_of: dt.date | Column = DEFAULT_AS_OF) -> Column:
    """Days from date of birth to ``as_of``; negative for later births."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(ref, dob)


def age_years(days: Column) -> Column:
    """Age in 365-day years, floored: one day before birth is age -1."""
    return F.floor(days / F.lit(365)).cast("int")


def age_band(age: Column, width: int = 5, upper: int = 100) -> Column:
    """Lower bound of the ``width``-year band holding ``age``; null outside
    ``[0, upper)``."""
    return F.when(
        (age >= 0) & (age < upper), (F.floor(age / F.lit(width)) * width).cast("int")
    )
