"""Date helpers that are independent of the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date

# Bits needed to store the day number of any date in years 1 to 9999.
DAY_NUMBER_BITS = 22

_SECONDS_PER_DAY = 86_400
_DAYS_BEFORE_1970 = 719_162


def iso_day(day: DateLike) -> str:
    """Format a date as ``yyyy-MM-dd``. Raises ``ValueError`` if the date is invalid."""
    return dt.date.fromisoformat(str(day)).isoformat()


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def day_number(day: Column | str) -> Column:
    """Return the number of days since 0001-01-01 for a column of dates or ``yyyy-MM-dd`` strings."""
    return F.unix_date(F.to_date(day)) + _DAYS_BEFORE_1970


def date_array(dates: Sequence[DateLike]) -> Column:
    """Return the given dates as an ``array<date>`` literal."""
    literals = ", ".join(f"'{iso_day(day)}'" for day in dates)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def shift_date_within(dates: Sequence[DateLike], day: Column, offset: int) -> Column:
    """Return the date ``offset`` positions after ``day`` in the ascending ``dates``, or null if out of bounds."""
    calendar = date_array(dates)
    return F.get(calendar, (F.array_position(calendar, day) - 1 + offset).cast("int"))
