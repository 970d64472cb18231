"""Reduce raw feed records to *changes*, the input to the history operators.

A changes DataFrame has the key and value columns and a boolean ``deleted__``. It holds one row per
non-null key, or one row per key and ``run_date__`` if it spans several runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.dates import DateLike, shift_date_within
from annals.functions.versions import has_key
from annals.operators.skew import aggregate_and_partition_by_key

IS_DELETED = "deleted__"
RUN_DATE = "run_date__"
ARRIVAL_SEQ = "arrival__"

_ROW = "row__"


@dataclass(frozen=True)
class CdcFlags:
    """A feed's CDC operation column and its insert, update and delete values.

    Only ``delete`` affects the history. Inserts and updates are both treated as upserts.
    """

    column: str = "flag"
    insert: str = "i"
    update: str = "u"
    delete: str = "d"

    def is_delete(self) -> Column:
        """Return whether the flag exactly matches the delete value. A null flag yields false, not null."""
        return F.col(self.column).eqNullSafe(self.delete)


@dataclass(frozen=True)
class FeedLayout:
    """The roles of a feed's columns.

    ``arrival`` is a sequence number that increases with arrival order, so rows that share it are duplicates.
    A feed without ``flags`` contains only upserts.
    """

    keys: Sequence[str]
    values: Sequence[str]
    arrival: str
    flags: CdcFlags | None = None

    def is_delete(self) -> Column:
        return self.flags.is_delete() if self.flags else F.lit(False)

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the latest record per key, treating the whole feed as one run."""
        return get_latest_per_key(self._records(feed), self.keys, [ARRIVAL_SEQ])

    def daily_changes(self, feed: DataFrame, date_col: str) -> DataFrame:
        """Return the latest record per key and ``date_col`` value, partitioned by key."""
        records = self._records(feed, F.col(date_col).alias(RUN_DATE))
        return get_latest_per_day(records, self.keys, RUN_DATE, [ARRIVAL_SEQ])

    def _records(self, feed: DataFrame, *extra_cols: Column) -> DataFrame:
        return feed.filter(has_key(self.keys)).select(
            *self.keys,
            *self.values,
            F.col(self.arrival).alias(ARRIVAL_SEQ),
            self.is_delete().alias(IS_DELETED),
            *extra_cols,
        )


def get_record_schema(changes: DataFrame) -> StructType:
    """Return the schema of the key and value columns of a changes DataFrame."""
    return changes.drop(IS_DELETED, RUN_DATE, ARRIVAL_SEQ).schema


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, with nulls sorting lowest.

    Partial aggregation means each task emits only one row per key, however many it reads.
    """
    row = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(F.max_by(row, F.struct(*order)).alias(_ROW))
    return latest_df.select(*keys, f"{_ROW}.*").select(*df.columns)


def get_latest_per_day(
    df: DataFrame, keys: Sequence[str], date_col: str, order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key and day according to ``order``, partitioned by key.

    Each key has at most one row per day, so window functions over the result are safe even for hot keys.
    """
    return aggregate_and_partition_by_key(
        df,
        keys,
        lambda subset_df: get_latest_per_key(subset_df, [*keys, date_col], order),
    )


def diff_extracts(
    extracts: DataFrame,
    layout: FeedLayout,
    date_col: str,
    dates: Sequence[DateLike],
    flags: CdcFlags = CdcFlags(),
) -> DataFrame:
    """Derive a CDC feed by diffing the full extracts taken on ``dates``, which must be in ascending order.

    A new or reappearing key is an insert, and a key with changed values is an update. A missing key is a
    delete, which carries the key's last values and the date of the first extract without it.
    """
    keys = layout.keys
    extract_date = F.col(RUN_DATE)
    payload = F.struct(*layout.values)
    date_window = Window.partitionBy(*keys).orderBy(RUN_DATE)
    previous_date = shift_date_within(dates, extract_date, -1)
    next_date = shift_date_within(dates, extract_date, 1)
    was_present = F.coalesce(
        F.lag(extract_date).over(date_window) == previous_date, F.lit(False)
    )
    upsert_flag = F.when(~was_present, flags.insert).when(
        F.lag(payload).over(date_window) != payload, flags.update
    )
    delete_flag = F.when(
        ~F.lead(extract_date).over(date_window).eqNullSafe(next_date), flags.delete
    )
    events = F.array(
        F.struct(extract_date.alias(date_col), upsert_flag.alias(flags.column)),
        F.struct(next_date.alias(date_col), delete_flag.alias(flags.column)),
    )
    return (
        layout.daily_changes(extracts, date_col)
        .withColumn(_ROW, events)
        .select(*keys, *layout.values, F.inline(_ROW))
        .filter(F.col(flags.column).isNotNull())
        .select(date_col, *keys, *layout.values, flags.column)
    )
