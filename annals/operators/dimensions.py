"""Build a dimension with surrogate keys, or a column-level change log, from a history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.versions import (
    END_DATE,
    START_DATE,
    has_key,
    is_open,
    get_value_columns,
)
from annals.operators.ordering import OrderedScan, deduplicate_sorted, add_row_numbers
from annals.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    preaggregate_hot_keys,
)


def assign_surrogate_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate versions and add a gapless surrogate ``version_key``, a per-key ``version_no``,
    and an ``is_current`` flag that marks each key's last open version.

    Deduplication and both row numberings share a single range shuffle and sort.
    """
    keyed_df = history.filter(has_key(keys))
    order_cols = [START_DATE, END_DATE, *get_value_columns(history, keys)]
    hot_keys = find_hot_keys(keyed_df, keys)
    # Put each version of a hot key in its own bucket so that range partitioning can split the key.
    bucket_cols = (
        {"piece__": F.when(hot_keys.matches(), F.struct(*order_cols))}
        if hot_keys
        else {}
    )
    group_cols = [*keys, *bucket_cols]
    partitioned_df = preaggregate_hot_keys(
        keyed_df, hot_keys, lambda df: df.distinct()
    ).repartitionByRange(*keys, *bucket_cols.values())
    versions = deduplicate_sorted(
        partitioned_df.withColumns(bucket_cols), group_cols, order_cols
    ).withColumn("open__", F.when(is_open(), True))
    flagged_df = (
        OrderedScan(
            group_cols,
            order_cols,
            number="version_no",
            after={"open_later__": "open__"},
        )
        .over(versions, NO_HOT_KEYS)
        .select(
            *history.columns,
            *bucket_cols,
            F.col("version_no").cast("int"),
            (is_open() & F.isnull("open_later__")).alias("is_current"),
        )
    )
    numbered_df = add_row_numbers(flagged_df, [*group_cols, *order_cols], "version_key")
    if hot_keys:
        numbered_df = _renumber_hot_keys(numbered_df, keys, hot_keys)
    return numbered_df.select(
        "version_key", *history.columns, "version_no", "is_current"
    )


def _renumber_hot_keys(
    numbered_df: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Derive ``version_no`` and ``is_current`` for hot keys from their consecutive surrogate keys."""
    surrogate_key = F.col("version_key")
    key_bounds = (
        numbered_df.filter(hot_keys.matches())
        .groupBy(*keys)
        .agg(
            F.min(surrogate_key).alias("first__"),
            F.max(F.when(is_open(), surrogate_key)).alias("current__"),
        )
    )
    # There are never more hot keys than shuffle partitions, so the broadcast stays small.
    return numbered_df.join(F.broadcast(key_bounds), list(keys), "left").withColumns(
        {
            "version_no": F.coalesce(
                surrogate_key - F.col("first__") + 1, "version_no"
            ).cast("int"),
            "is_current": F.coalesce(surrogate_key == F.col("current__"), "is_current"),
        }
    )


def get_column_changes(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per column that changed between consecutive distinct versions, with values cast to strings."""
    keyed_df = history.filter(has_key(keys))
    value_cols = get_value_columns(history, keys)
    previous = F.col("previous__")
    hot_keys = find_hot_keys(keyed_df, keys)
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(START_DATE).alias("changed_on"),
            previous[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
            previous[name].eqNullSafe(F.col(name)).alias("same__"),
        )
        for name in value_cols
    ]
    return (
        OrderedScan(
            keys,
            [START_DATE, END_DATE, *value_cols],
            number="version_no",
            before={"previous__": "content__"},
        )
        .over(
            keyed_df,
            hot_keys,
            untie=lambda df: df.distinct().withColumn(
                "content__", F.struct(*value_cols)
            ),
        )
        .filter(previous.isNotNull())
        .select(*keys, F.col("version_no").cast("int"), F.inline(F.array(*comparisons)))
        .filter(~F.col("same__"))
        .drop("same__")
    )
