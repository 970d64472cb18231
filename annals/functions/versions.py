"""Column definitions and row predicates for SCD Type 2 history tables.

Each row is one *version* of a key, effective from ``start_date__`` (inclusive) to ``end_date__``
(exclusive). Both are ``yyyy-MM-dd`` strings, which sort chronologically. A version that is still
in effect is *open*: its end date is 9999-12-31.

Column names ending in two underscores are reserved for the library.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, iso_day

START_DATE = "start_date__"
END_DATE = "end_date__"
OPEN_END_DATE = "9999-12-31"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def has_key(key_columns: Sequence[str]) -> Column:
    """Return true if all key columns are non-null."""
    return all_of(F.col(key).isNotNull() for key in key_columns)


def null_safe_equals(columns: Sequence[str], other: Column) -> Column:
    """Return true if ``columns`` equal the fields of the same name in the struct ``other``.

    Null equals null, NaN equals NaN and 0.0 equals -0.0. The result is never null.
    """
    return F.struct(*columns) == F.struct(
        *[other[name].alias(name) for name in columns]
    )


def is_open() -> Column:
    """Return true for open (current) versions. On a stored table, this filter prunes all closed partitions."""
    return F.col(END_DATE) == OPEN_END_DATE


def has_positive_duration() -> Column:
    """Return true for versions effective for at least one day."""
    return F.col(START_DATE) < F.col(END_DATE)


def is_effective_on(day: DateLike) -> Column:
    """Return true for versions effective on ``day``."""
    return (F.col(START_DATE) <= iso_day(day)) & (F.col(END_DATE) > iso_day(day))


def get_value_columns(history_df: DataFrame, key_columns: Sequence[str]) -> list[str]:
    """Return the column names in table order, excluding the key columns and the start and end dates."""
    return [
        name
        for name in history_df.columns
        if name not in (*key_columns, START_DATE, END_DATE)
    ]
