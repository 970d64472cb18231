"""Data quality checks to run on typed feeds before they are applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.dates import to_utc_date
from annals.functions.text import is_blank
from annals.functions.versions import has_key, is_open
from annals.operators.conflicts import IS_CONFLICTING, find_conflicts
from annals.operators.feeds import FeedLayout
from annals.operators.lookups import lookup_join
from annals.operators.skew import find_hot_keys


def audit_feed(
    feed: DataFrame, history: DataFrame, layout: FeedLayout, batch_col: str
) -> DataFrame:
    """Return the count (``n``) of each ``issue`` per batch of a CDC feed, including zero counts.

    ``repeated_row`` counts redundant duplicates; the other issues count each record once. ``duplicate_id`` counts
    keys with multiple records. ``delete_unknown`` counts deletes of keys with no open row and no earlier upsert.
    """
    keys = layout.keys
    arrival_col = layout.arrival
    flags = layout.flags
    has_valid_key = has_key(keys)
    flag = F.col(flags.column)
    is_delete = flags.is_delete()
    upserts_df = feed.filter(has_valid_key & ~is_delete).select(*keys, arrival_col)
    known_keys_df = (
        upserts_df.unionByName(
            history.filter(is_open() & has_valid_key).select(*keys),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.bool_or(F.isnull(arrival_col)).alias("stored__"),
            F.min(arrival_col).alias("first_sent__"),
        )
    )
    was_known = F.coalesce(
        F.col("stored__") | (F.col("first_sent__") < F.col(arrival_col)), F.lit(False)
    )
    deduplicated_df = feed.groupBy(batch_col, arrival_col, *keys, flag).agg(
        F.count("*").alias("copies__")
    )
    issue_counts = {
        "repeated_row": F.sum("copies__") - F.count("*"),
        "null_id": F.count_if(~has_valid_key),
        "duplicate_id": (F.count_if(has_valid_key) > 1).cast("long"),
        "null_flag": F.count_if(flag.isNull()),
        "unknown_flag": F.count_if(
            ~flag.isin(flags.insert, flags.update, flags.delete)
        ),
        "delete_unknown": F.count_if(has_valid_key & is_delete & ~was_known),
    }
    return (
        lookup_join(deduplicated_df, known_keys_df, keys, find_hot_keys(feed, keys))
        .groupBy(batch_col, *keys)
        .agg(*[count.alias(issue) for issue, count in issue_counts.items()])
        .groupBy(batch_col)
        .agg(*[F.sum(issue).alias(issue) for issue in issue_counts])
        .unpivot(batch_col, list(issue_counts), "issue", "n")
    )


def validate_feed(
    feed: DataFrame, layout: FeedLayout, batch_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a feed with unreliable ordering into valid records (one per batch and key) and rejected records.

    The rejection ``reason`` is ``null_id`` for a null key, or ``conflicting_id`` if two records with the same key
    and batch differ in a value or the CDC flag.
    """
    batch_key = [batch_col, *layout.keys]
    has_valid_key = has_key(layout.keys)
    compare_cols = [*layout.values, *([layout.flags.column] if layout.flags else [])]
    passthrough_cols = [
        name for name in feed.columns if name not in (*batch_key, *compare_cols)
    ]
    conflicts = find_conflicts(feed, batch_key, compare_cols, passthrough_cols)
    rejected_df = (
        conflicts.marked.filter(~has_valid_key | F.col(IS_CONFLICTING))
        .select(
            *feed.columns,
            F.when(has_valid_key, "conflicting_id")
            .otherwise("null_id")
            .alias("reason"),
        )
        .distinct()
    )
    return conflicts.agreed.select(*feed.columns), rejected_df


def profile_columns(
    feed: DataFrame, batch_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact row, null, blank, distinct and top-value counts and the maximum length per batch and column."""
    value, frequency = F.col("value"), F.col("rows")
    frequencies_df = (
        feed.unpivot(
            batch_col,
            [F.col(name).cast("string") for name in columns],
            "column_name",
            "value",
        )
        .groupBy(batch_col, "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    return frequencies_df.groupBy(batch_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(F.when(is_blank(value), frequency).otherwise(0)).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias("top_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def count_late_arrivals(
    df: DataFrame, arrival_col: str, load_date_col: str, event_time_col: str
) -> DataFrame:
    """Count the undated, future-dated, on-time (up to a day old) and late records per load date, along with
    the distinct event dates of the late records. Duplicate records count once."""
    delay, count = F.col("delay"), F.col("count")
    categories = {
        "undated": delay.isNull(),
        "ahead": delay < 0,
        "on_time": delay.between(0, 1),
        "late": delay > 1,
    }
    delay_counts_df = (
        df.select(
            arrival_col,
            load_date_col,
            F.datediff(load_date_col, to_utc_date(event_time_col)).alias("delay"),
        )
        .distinct()
        .groupBy(load_date_col, "delay")
        .count()
    )
    return delay_counts_df.groupBy(load_date_col).agg(
        F.sum(count).alias("records"),
        *[
            F.sum(F.when(condition, count).otherwise(0)).alias(name)
            for name, condition in categories.items()
        ],
        F.count_if(categories["late"]).alias("late_days"),
        F.max(delay).alias("max_delay"),
    )
