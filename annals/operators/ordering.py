"""Row numbering and lag/lead lookups that avoid sending a hot key or a whole table to a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annals.operators.skew import HotKeys
from annals.storage.scratch import checkpoint

_SLICE = "slice__"
_ROWS = "rows__"
_CARRIED = "carried__"
_FIRST = "is_first__"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
INDEX_BITS = 33


def previous_non_null(name: str, window: WindowSpec) -> Column:
    """Return the nearest preceding non-null value of a column in the window."""
    return F.expr(f"lag(`{name}`) IGNORE NULLS").over(window)


def next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the nearest following non-null value of a column in the window."""
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def deduplicate_sorted(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order``. Each key's rows must fit in a single task.

    Unlike ``distinct``, this builds no hash table, and shares its shuffle and sort with a window or join on the keys.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return rows.withColumn(_FIRST, is_first).filter(_FIRST).drop(_FIRST)


@dataclass(frozen=True)
class OrderedScan:
    """Skew-aware window functions over each key's rows. ``order`` must have no ties, and keys must not be null.

    ``number`` names the output column for the 1-based row number within a key. ``before`` and ``after`` map output
    column names to the source column whose previous or next non-null value they receive.
    """

    keys: Sequence[str]
    order: Sequence[str]
    number: str | None = None
    before: Mapping[str, str] = field(default_factory=dict)
    after: Mapping[str, str] = field(default_factory=dict)

    def over(
        self,
        rows: DataFrame,
        hot: HotKeys,
        untie: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Add the output columns to ``rows``. Regular keys use a single window; hot keys are range-partitioned.

        ``untie`` is an aggregation applied first to remove ties. For regular keys it shares the window's shuffle.
        """
        regular_df = rows.filter(~hot.matches()) if hot else rows
        windowed_df = self._within(
            untie(regular_df.repartition(*self.keys)) if untie else regular_df,
            self.keys,
        )
        if not hot:
            return windowed_df
        hot_df = rows.filter(hot.matches())
        return windowed_df.unionByName(
            self._in_slices(untie(hot_df) if untie else hot_df)
        )

    def _within(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        window_exprs = {
            name: previous_non_null(source, window)
            for name, source in self.before.items()
        }
        window_exprs |= {
            name: next_non_null(source, window) for name, source in self.after.items()
        }
        if self.number:
            window_exprs[self.number] = F.row_number().over(window).cast("long")
        return rows.withColumns(window_exprs)

    def _in_slices(self, rows: DataFrame) -> DataFrame:
        """Apply the window per range partition, then correct the results across partition boundaries."""
        # Range boundaries are sampled, so checkpoint to give both passes below the same partitioning.
        partitioned_df = rows.repartitionByRange(*self.keys, *self.order)
        sliced_df = checkpoint(
            partitioned_df.withColumn(_SLICE, F.spark_partition_id())
        )
        partition_cols = [*self.keys, _SLICE]
        carryover = F.col(_CARRIED)
        corrections = {
            name: F.coalesce(name, carryover[name])
            for name in (*self.before, *self.after)
        }
        if self.number:
            corrections[self.number] = F.col(self.number) + carryover[_ROWS]
        windowed_df = self._within(sliced_df, partition_cols).join(
            self._beyond_slices(sliced_df), partition_cols
        )
        return windowed_df.withColumns(corrections).drop(_SLICE, _CARRIED)

    def _beyond_slices(self, sliced_df: DataFrame) -> DataFrame:
        """For each key and partition, return the row offset and the nearest non-null values outside the partition."""

        def sort_key_if_not_null(source: str) -> Column:
            return F.when(F.col(source).isNotNull(), F.struct(*self.order))

        boundaries_df = sliced_df.groupBy(*self.keys, _SLICE).agg(
            F.count("*").alias(_ROWS),
            *[
                F.max_by(source, sort_key_if_not_null(source)).alias(name)
                for name, source in self.before.items()
            ],
            *[
                F.min_by(source, sort_key_if_not_null(source)).alias(name)
                for name, source in self.after.items()
            ],
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carryover = F.struct(
            (F.sum(_ROWS).over(slice_window) - F.col(_ROWS)).alias(_ROWS),
            *[
                previous_non_null(name, slice_window).alias(name)
                for name in self.before
            ],
            *[next_non_null(name, slice_window).alias(name) for name in self.after],
        )
        return boundaries_df.select(*self.keys, _SLICE, carryover.alias(_CARRIED))


def add_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive, 1-based global row numbers sorted by ``order``, which must have no ties.

    The rows are range-sorted, and each partition's row indexes are offset by the sizes of the preceding partitions.
    """
    indexed_df = checkpoint(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, INDEX_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return indexed_df.withColumn(
        name, partition_offset + F.col(name).bitwiseAND((1 << INDEX_BITS) - 1)
    )
