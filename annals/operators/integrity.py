"""Detect and repair integrity issues in a history table.

Each operator first aggregates to one row per key and start date, which bounds the size of later window partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from annals.functions.versions import (
    END_DATE,
    OPEN_END_DATE,
    START_DATE,
    has_key,
    has_positive_duration,
    is_open,
    get_value_columns,
)
from annals.operators.lookups import SizedLookup
from annals.operators.skew import aggregate_and_partition_by_key
from annals.operators.timeline import get_effective_versions

MERGED_ROWS = "merged_rows"
DISTINCT_ROWS = "distinct_rows__"

_COPIES = "copies__"


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count (``n``) of each ``issue`` per key.

    The issues are ``repeated_row``, ``extra_open``, ``backwards``, ``overlap`` (rows that share a day with
    another) and ``gap`` (uncovered date ranges). Rows with a null key are reported only as ``null_id``.
    """
    stats_per_start = (
        count_intervals(history, keys)
        .groupBy(
            *keys,
            has_positive_duration().alias("covers__"),
            F.to_date(START_DATE).alias(START_DATE),
        )
        .agg(
            F.sum(DISTINCT_ROWS).alias("rows__"),
            F.sum(_COPIES).alias(_COPIES),
            F.sum(F.when(is_open(), F.col(DISTINCT_ROWS))).alias("open__"),
            F.sum(
                F.when(F.col(START_DATE) > F.col(END_DATE), F.col(DISTINCT_ROWS))
            ).alias("backwards__"),
            F.max(F.to_date(END_DATE)).alias(END_DATE),
        )
    )
    # Empty intervals sort first, so the row after a non-empty interval is the next non-empty one.
    start_window = Window.partitionBy(*keys).orderBy("covers__", START_DATE)
    has_duration = F.col("covers__")
    row_count = F.col("rows__")
    previous_max_end = F.col("reached__")
    windowed_df = stats_per_start.withColumns(
        {
            "reached__": max_preceding_end(
                F.when(has_duration, F.col(END_DATE)), start_window
            ),
            "next__": F.lead(START_DATE).over(start_window),
        }
    )
    overlaps = (
        (row_count > 1)
        | (previous_max_end > F.col(START_DATE))
        | (F.col("next__") < F.col(END_DATE))
    )
    issues = {
        "repeated_row": F.sum(_COPIES) - F.sum(row_count),
        "extra_open": F.sum("open__") - 1,
        "backwards": F.sum("backwards__"),
        "overlap": F.sum(F.when(has_duration & overlaps, row_count)),
        "gap": F.count_if(has_duration & (previous_max_end < F.col(START_DATE))),
    }
    issue_counts = windowed_df.groupBy(*keys).agg(
        F.when(~has_key(keys), F.sum(_COPIES)).alias("null_id"),
        *[F.when(has_key(keys), count).alias(issue) for issue, count in issues.items()],
    )
    return issue_counts.unpivot(list(keys), ["null_id", *issues], "issue", "n").filter(
        F.col("n") > 0
    )


def repair_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repair a history table so that every key has at most one version on any day.

    Rows with a null key or non-positive duration are dropped. Among versions with the same start date, the
    one that sorts last is kept. A version that overlaps the next one is closed at that version's start date.
    """
    next_start = F.lead(START_DATE, 1, OPEN_END_DATE).over(
        Window.partitionBy(*keys).orderBy(START_DATE)
    )
    return get_effective_versions(history, keys).withColumn(
        END_DATE, F.least(END_DATE, next_start)
    )


def get_rows_removed_by_repair(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows that :func:`repair_history` removes, with the ``reason`` and number of ``copies``."""
    join_keys = [*keys, START_DATE]
    sort_key = F.struct(END_DATE, *get_value_columns(history, keys))
    is_valid = has_key(keys) & has_positive_duration()
    is_retained = sort_key.eqNullSafe(F.col("winner__"))
    stats_per_start = (
        history.filter(is_valid)
        .groupBy(*join_keys)
        .agg(F.max(sort_key).alias("winner__"), F.count("*").alias(_COPIES))
    )
    duplicate_starts = SizedLookup.of(
        stats_per_start.filter(F.col(_COPIES) > 1).drop(_COPIES), join_keys
    )
    reason = (
        F.when(~has_key(keys), "null_id")
        .when(~has_positive_duration(), "no_length")
        .when(is_retained, "repeated_row")
        .otherwise("same_start")
    )
    return (
        duplicate_starts.join(history)
        .filter(~is_valid | F.isnotnull("winner__"))
        .select(
            *history.columns,
            reason.alias("reason"),
            is_retained.cast("long").alias("kept__"),
        )
        .groupBy(*history.columns, "reason")
        .agg((F.count("*") - F.max("kept__")).alias("copies"))
        .filter(F.col("copies") > 0)
    )


def merge_equal_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a key's overlapping or adjacent versions that have equal values, counting them in ``merged_rows``.

    Rows with a null key or non-positive duration pass through unmerged.
    """
    is_mergeable = has_key(keys) & has_positive_duration()
    group_cols = [*keys, *get_value_columns(history, keys)]
    counted_df = history.withColumn(MERGED_ROWS, F.lit(1).cast("long"))
    intervals = aggregate_and_partition_by_key(
        counted_df.filter(is_mergeable),
        group_cols,
        lambda df: _longest_interval_per_start(df, group_cols),
    )
    return counted_df.filter(~is_mergeable).unionByName(
        _merge_intervals(intervals, group_cols)
    )


def count_intervals(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's distinct intervals with their distinct row count (``distinct_rows__``), partitioned by key."""
    interval_cols = [*keys, START_DATE, END_DATE]
    value_cols = get_value_columns(history, keys)

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*interval_cols, *value_cols)
            .agg(
                F.max(DISTINCT_ROWS).alias(DISTINCT_ROWS), F.sum(_COPIES).alias(_COPIES)
            )
            .groupBy(*interval_cols)
            .agg(
                F.sum(DISTINCT_ROWS).alias(DISTINCT_ROWS), F.sum(_COPIES).alias(_COPIES)
            )
            .withColumns(dict.fromkeys(value_cols, F.lit(None)))
        )

    counted_df = history.withColumns(
        dict.fromkeys((DISTINCT_ROWS, _COPIES), F.lit(1).cast("long"))
    )
    return aggregate_and_partition_by_key(counted_df, keys, aggregate_counts).drop(
        *value_cols
    )


def _longest_interval_per_start(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    max_end = F.max(F.to_date(END_DATE)).cast("string")
    return df.groupBy(*group_cols, START_DATE).agg(
        max_end.alias(END_DATE), F.sum(MERGED_ROWS).alias(MERGED_ROWS)
    )


def _merge_intervals(intervals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's intervals into contiguous date ranges (gaps and islands)."""
    start_window = Window.partitionBy(*group_cols).orderBy(START_DATE)
    return (
        intervals.withColumn(
            "after_gap__",
            max_preceding_end(F.col(END_DATE), start_window) < F.col(START_DATE),
        )
        .withColumn("stretch__", F.count_if("after_gap__").over(start_window))
        .groupBy(*group_cols, "stretch__")
        .agg(
            F.min(START_DATE).alias(START_DATE),
            F.max(END_DATE).alias(END_DATE),
            F.sum(MERGED_ROWS).alias(MERGED_ROWS),
        )
        .drop("stretch__")
    )


def max_preceding_end(end_date: Column, window: WindowSpec) -> Column:
    """Return the maximum end date over the preceding rows of the window."""
    return F.max(end_date).over(window.rowsBetween(Window.unboundedPreceding, -1))
