"""Grouped counts over regular tables and over time for SCD2 history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, date_array, iso_day
from annals.functions.versions import END_DATE, OPEN_END_DATE, START_DATE, has_key
from annals.operators import scd2
from annals.operators.integrity import DISTINCT_ROWS, count_intervals, max_preceding_end


def group_count(
    df: DataFrame, group_columns: Sequence[str | Column], value_column: str
) -> DataFrame:
    """Count the non-null values per group as ``count_<value_column>``. Null keys form their own group.

    Also supports streaming DataFrames.
    """
    return df.groupBy(*group_columns).agg(
        F.count(value_column).alias(f"count_{value_column}")
    )


def compute_completeness(
    df: DataFrame, group_column: str, measures: Sequence[str]
) -> DataFrame:
    """Count the rows (``group_rows``) and non-null values (``filled``) per group and ``measure`` in a single scan."""
    counts = df.groupBy(group_column).agg(
        F.count("*").alias("group_rows"), *[F.count(m).alias(m) for m in measures]
    )
    unpivoted = counts.unpivot(
        [group_column, "group_rows"], list(measures), "measure", "filled"
    )
    return unpivoted.select(group_column, "measure", "group_rows", "filled")


def count_cube(
    df: DataFrame, group_columns: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Compute the named ``counts`` for every subset of ``group_columns``.

    ``level`` names the grouping set, which distinguishes a null group value from a rolled-up column. The ``all``
    level has a row even for empty input. Rows are pre-aggregated at the finest grain before the cube expands them.
    """
    base_counts = df.groupBy(*group_columns).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    level = F.concat_ws(
        "_", *[F.when(F.grouping(name) == 0, name) for name in group_columns]
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in counts]
    cube = base_counts.cube(*group_columns).agg(
        *totals, F.when(level == "", "all").otherwise(level).alias("level")
    )
    grand_total = df.sparkSession.range(1).select(F.lit("all").alias("level"))
    return (
        cube.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *group_columns)
        .agg(*totals)
    )


def daily_counts(
    history: DataFrame, keys: Sequence[str], first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Count the active keys (``keys_in_force``) and the distinct versions opened and closed per ``calendar_day``.

    Versions are not exploded into days. The part of each interval not covered by earlier versions of the same key
    emits +1 at its start and -1 at its end, and a running sum over the calendar gives the active key count.
    """
    range_start = F.to_date(F.lit(iso_day(first_day)))
    range_end = F.to_date(F.lit(iso_day(last_day)))
    start = F.to_date(START_DATE)
    end = F.to_date(END_DATE)
    version_count = F.col(DISTINCT_ROWS)
    effective_start = F.col("since__")
    key_window = Window.partitionBy(*keys).orderBy(START_DATE, END_DATE)
    key_delta = (effective_start < end).cast("long")

    def make_event(day: Column, measure: str, amount: Column) -> Column:
        return F.struct(
            day.alias("calendar_day"),
            F.lit(measure).alias("measure"),
            amount.alias("amount"),
        )

    def sum_measure(measure: str) -> Column:
        return F.sum(F.when(F.col("measure") == measure, F.col("amount")).otherwise(0))

    events = F.array(
        make_event(effective_start, "keys", key_delta),
        make_event(end, "keys", -key_delta),
        make_event(start, "opened", version_count),
        make_event(end, "closed", version_count),
    )
    calendar = history.sparkSession.range(1).select(
        F.explode(F.sequence(range_start, range_end)).alias("calendar_day")
    )
    return (
        count_intervals(history.filter(has_key(keys)), keys)
        .withColumn(
            "since__",
            F.greatest(start, max_preceding_end(end, key_window), range_start),
        )
        .select(F.inline(events))
        .filter(F.col("calendar_day").between(range_start, range_end))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("calendar_day")
        .agg(
            F.sum(sum_measure("keys"))
            .over(Window.orderBy("calendar_day"))
            .alias("keys_in_force"),
            sum_measure("opened").alias("versions_opened"),
            sum_measure("closed").alias("versions_closed"),
        )
    )


def group_count_by_run(
    outcomes: DataFrame,
    group_column: str,
    value_column: str,
    run_dates: Sequence[DateLike],
) -> DataFrame:
    """Compute :func:`group_count` for the open rows after each run, from :func:`scd2.compute_replay_outcomes`.

    A single scan covers all runs. A group's totals change only on days when its versions open or close, and are
    carried forward to every run until the next change.
    """
    run_date_array = date_array(run_dates)
    day = F.col("day__")
    is_new = F.col(scd2.OUTCOME).isin(scd2.INSERTED, scd2.NEW_VERSION)
    effective_start = F.when(is_new, F.to_date(START_DATE)).otherwise(
        F.get(run_date_array, 0)
    )
    events = F.array(
        F.struct(effective_start.alias("day__"), F.lit(1).alias("step__")),
        F.struct(F.to_date(END_DATE).alias("day__"), F.lit(-1).alias("step__")),
    )
    daily_deltas = (
        outcomes.select(
            group_column,
            F.isnotnull(value_column).cast("int").alias("filled__"),
            F.inline(events),
        )
        .groupBy(group_column, day)
        .agg(
            F.sum("step__").alias("rows__"),
            F.sum(F.col("step__") * F.col("filled__")).alias("filled__"),
        )
    )
    group_window = Window.partitionBy(group_column).orderBy(day)
    running_totals = daily_deltas.withColumns(
        {
            "rows__": F.sum("rows__").over(group_window),
            "filled__": F.sum("filled__").over(group_window),
            "until__": F.coalesce(
                F.lead(day).over(group_window), F.to_date(F.lit(OPEN_END_DATE))
            ),
        }
    )
    return running_totals.filter(F.col("rows__") > 0).select(
        F.explode(
            F.filter(
                run_date_array,
                lambda run_date: (run_date >= day) & (run_date < F.col("until__")),
            )
        ).alias("run_date"),
        group_column,
        F.col("filled__").alias(f"count_{value_column}"),
    )
