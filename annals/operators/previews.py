"""Dry-run reports that show how a feed would change a history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, date_array
from annals.functions.versions import any_of, has_key, is_open, get_value_columns
from annals.operators.feeds import IS_DELETED, RUN_DATE

# Actions for keys present in a run's feed. Open keys absent from the feed are reported as "as_is".
_FEED_ACTIONS = ("insert", "update", "unchanged", "delete", "delete_unknown")

_OPEN_ROWS = "open_rows__"
_MIN_VALUE = "least__"
_MAX_VALUE = "greatest__"


def classify_changes(
    history: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``action`` for each open or changed key, with ``<column>_changed`` flags marking updated values."""
    value_cols = get_value_columns(history, keys)
    action = _classify_action(
        F.col(_OPEN_ROWS).isNotNull(), any_of(map(_column_differs, value_cols))
    )
    change_flags = [
        ((action == "update") & _column_differs(name)).alias(f"{name}_changed")
        for name in value_cols
    ]
    return _join_open_key_summary(history, changes, keys).select(
        *keys, action.alias("action"), *change_flags
    )


def reconcile(history: DataFrame, extract: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that differ between the open rows and a full extract, supplied as change records."""
    value_cols = get_value_columns(history, keys)
    finding = (
        F.when(F.isnull(_OPEN_ROWS), "missing_in_history")
        .when(F.isnull(IS_DELETED), "missing_in_extract")
        .when(any_of(map(_column_differs, value_cols)), "different")
    )
    differing_cols = F.concat_ws(
        ",", *[F.when(_column_differs(name), name) for name in value_cols]
    )
    findings_df = _join_open_key_summary(history, extract, keys).select(
        *keys,
        finding.alias("finding"),
        F.zeroifnull(_OPEN_ROWS).alias("open_rows"),
        F.when(finding == "different", differing_cols).alias("differing_columns"),
    )
    return findings_df.filter(F.col("finding").isNotNull())


def build_run_report(
    history: DataFrame,
    daily_changes: DataFrame,
    keys: Sequence[str],
    run_dates: Sequence[DateLike],
) -> DataFrame:
    """Count the keys (``ids``) per run and ``action`` for a series of runs.

    Untouched keys are never materialized per run. Their count is derived from a running total of open keys,
    computed over a table with one row per run.
    """
    value_cols = get_value_columns(history, keys)
    key_window = Window.partitionBy(*keys).orderBy(RUN_DATE)
    previous = F.col("previous__")
    lagged_df = daily_changes.withColumn(
        "previous__",
        F.lag(F.struct(IS_DELETED, F.struct(*value_cols).alias("content"))).over(
            key_window
        ),
    )
    has_open_rows = F.col(_OPEN_ROWS).isNotNull()
    action = F.when(
        previous.isNull(),
        _classify_action(has_open_rows, any_of(map(_column_differs, value_cols))),
    ).otherwise(
        _classify_action(
            ~previous[IS_DELETED], previous["content"] != F.struct(*value_cols)
        )
    )
    actions_df = _join_open_key_summary(history, lagged_df, keys).select(
        RUN_DATE,
        action.alias("action"),
        (has_open_rows & previous.isNull()).alias("stored"),
    )
    run_dates_df = history.sparkSession.range(1).select(
        F.explode(date_array(run_dates)).alias(RUN_DATE)
    )
    run_counts_df = (
        actions_df.unionByName(run_dates_df, allowMissingColumns=True)
        .groupBy(F.col(RUN_DATE).alias("run_date"))
        .agg(
            F.count_if("stored").alias("stored"),
            *[
                F.count_if(F.col("action") == name).alias(name)
                for name in _FEED_ACTIONS
            ],
        )
    )

    running_window = Window.orderBy("run_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_key_count = F.sum("stored").over(full_window) + F.sum(
        F.col("insert") - F.col("delete")
    ).over(running_window)
    return (
        run_counts_df.withColumn(
            "as_is",
            open_key_count - F.col("insert") - F.col("update") - F.col("unchanged"),
        )
        .unpivot("run_date", ["as_is", *_FEED_ACTIONS], "action", "ids")
        .filter(F.col("run_date").isNotNull() & (F.col("ids") > 0))
    )


def _join_open_key_summary(
    history: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the changes with a one-row summary of each key's open rows.

    All open rows equal a value if and only if their minimum and maximum do. Each value is wrapped in a struct
    so that nulls are included in the comparison.
    """
    value_cols = get_value_columns(history, keys)
    open_keys_df = (
        history.filter(is_open() & has_key(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias(_OPEN_ROWS),
            F.struct(*[F.min(F.struct(name)).alias(name) for name in value_cols]).alias(
                _MIN_VALUE
            ),
            F.struct(*[F.max(F.struct(name)).alias(name) for name in value_cols]).alias(
                _MAX_VALUE
            ),
        )
    )
    return open_keys_df.join(changes, list(keys), "full_outer")


def _column_differs(name: str) -> Column:
    """Return true where any open row differs from the change record in this column."""
    return (F.col(_MIN_VALUE)[name] != F.struct(name)) | (
        F.col(_MAX_VALUE)[name] != F.struct(name)
    )


def _classify_action(was_open: Column, has_changed: Column) -> Column:
    return (
        F.when(F.isnull(IS_DELETED), "as_is")
        .when(F.col(IS_DELETED), F.when(was_open, "delete").otherwise("delete_unknown"))
        .when(~was_open, "insert")
        .when(has_changed, "update")
        .otherwise("unchanged")
    )
