"""Apply changes to a slowly changing dimension (SCD) Type 2 history table.

All variants follow the same rule. A delete closes the key's open versions, regardless of its values. An
upsert closes the open versions that differ from it, and inserts a new version unless a matching one remains
open. Closed versions, null keys and duplicate rows are preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, iso_day
from annals.functions.versions import (
    END_DATE,
    OPEN_END_DATE,
    START_DATE,
    has_key,
    is_open,
    null_safe_equals,
    get_value_columns,
)
from annals.operators.feeds import (
    IS_DELETED,
    RUN_DATE,
    FeedLayout,
    CdcFlags,
    diff_extracts,
)
from annals.operators.frames import evaluate_once, collect_distinct_dates
from annals.operators.lookups import lookup_join
from annals.operators.skew import HotKeys

# A run's outcome for each version. The first two stay open, the next two are closed, the last two are new.
OUTCOME = "outcome__"
AS_IS = "as_is"
UNCHANGED = "unchanged"
SUPERSEDED = "superseded"
REMOVED = "deleted"
INSERTED = "inserted"
NEW_VERSION = "new_version"
OUTCOMES = (AS_IS, UNCHANGED, SUPERSEDED, REMOVED, INSERTED, NEW_VERSION)

_FIRST_CHANGE = "first__"
_CHANGE = "step__"
_OPEN_ROWS = "open_rows__"
_RETAINED_START = "kept_since__"


def apply_changes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    run_date: DateLike,
    overwritten: Sequence[str] = (),
) -> DataFrame:
    """Apply one run's changes and return the full history.

    ``overwritten`` columns are SCD Type 1: changes update the open version in place without creating a new one.
    """
    return _with_closed_rows(
        history, compute_run_outcomes(history, changes, keys, run_date, overwritten)
    )


def compute_change_set(
    history: DataFrame, changes: DataFrame, keys: Sequence[str], run_date: DateLike
) -> DataFrame:
    """Return only the versions that a run closes or opens, with their outcome as ``kind``."""
    outcomes = compute_run_outcomes(history, changes, keys, run_date)
    changed_df = outcomes.filter(~F.col(OUTCOME).isin(AS_IS, UNCHANGED))
    return changed_df.select(F.col(OUTCOME).alias("kind"), *history.columns)


def replay_changes(
    history: DataFrame, daily_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full history after one run per ``run_date__``. The cost does not grow with the number of runs."""
    return _with_closed_rows(
        history, compute_replay_outcomes(history, daily_changes, keys)
    )


def replay_extracts(
    history: DataFrame, extracts: DataFrame, layout: FeedLayout, date_col: str
) -> DataFrame:
    """Return the full history after one run per full extract, closing the keys missing from each extract."""
    extract_dates = collect_distinct_dates(extracts, date_col)
    flags = CdcFlags(column="flag__")
    diff_df = diff_extracts(extracts, layout, date_col, extract_dates, flags)
    changes = diff_df.withColumns(
        {RUN_DATE: F.col(date_col), IS_DELETED: flags.is_delete()}
    )
    return _with_closed_rows(
        history,
        compute_replay_outcomes(
            history, changes, layout.keys, min(extract_dates, default=None)
        ),
    )


def build_history(
    daily_changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build a history table from scratch, with one run per ``run_date__``."""
    return (
        _get_effective_changes(daily_changes, keys, value_cols)
        .filter(~F.col(IS_DELETED))
        .select(*keys, *value_cols, START_DATE, END_DATE)
    )


def build_placeholder_versions(
    history: DataFrame, facts: DataFrame, keys: Sequence[str], fact_date: Column
) -> DataFrame:
    """Build an open, null-valued version for each fact key with no history, starting at its earliest ``fact_date``."""
    first_seen_df = (
        facts.filter(has_key(keys))
        .groupBy(*keys)
        .agg(F.min(fact_date).cast("string").alias(START_DATE))
    )
    unmatched_df = first_seen_df.join(
        history.select(*keys).distinct(), list(keys), "left_anti"
    )
    null_values = {
        name: F.lit(None).cast(history.schema[name].dataType)
        for name in get_value_columns(history, keys)
    }
    return unmatched_df.withColumns(
        {**null_values, END_DATE: F.lit(OPEN_END_DATE)}
    ).select(*history.columns)


def compute_run_outcomes(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    run_date: DateLike,
    overwritten: Sequence[str] = (),
    hot: HotKeys | None = None,
    small: bool = False,
) -> DataFrame:
    """Apply one run to the open rows of ``history`` and return them and any new versions, tagged with ``outcome__``.

    ``hot`` holds the hot keys of the open rows, if already known. Set ``small`` if the changes have been
    measured and are small enough to broadcast. This avoids sampling and shuffling the open rows.
    """
    dated_changes = changes.withColumns(
        {
            START_DATE: F.lit(iso_day(run_date)),
            END_DATE: F.lit(OPEN_END_DATE),
            _FIRST_CHANGE: F.lit(True),
        }
    )
    return _resolve_outcomes(
        history.filter(is_open()),
        dated_changes,
        keys,
        hot,
        overwritten=overwritten,
        small=small,
    )


def compute_replay_outcomes(
    history: DataFrame,
    daily_changes: DataFrame,
    keys: Sequence[str],
    complete_on: DateLike | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like :func:`compute_run_outcomes`, for multiple runs. ``outcome__`` is relative to the existing open rows.

    ``complete_on`` is the date of an initial run that contains every active key, so all other keys are closed.
    """
    dated_changes = _get_effective_changes(
        daily_changes, keys, get_value_columns(history, keys)
    )
    if complete_on is not None:
        complete_on = iso_day(complete_on)
        dated_changes = dated_changes.withColumn(
            _FIRST_CHANGE, F.col(START_DATE) == complete_on
        )
    return _resolve_outcomes(
        history.filter(is_open()), dated_changes, keys, hot, complete_on=complete_on
    )


def _with_closed_rows(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    return history.filter(~is_open()).unionByName(outcomes.drop(OUTCOME))


def _get_effective_changes(
    daily_changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicate changes per key, and end-date each remaining change at the start of the next.

    A key has one change per run, so window size is bounded by the number of run dates, even for hot keys.
    """
    key_window = Window.partitionBy(*keys).orderBy(RUN_DATE)
    state = F.when(~F.col(IS_DELETED), F.struct(*value_cols))
    flagged_df = daily_changes.withColumns(
        {
            _FIRST_CHANGE: F.lag(RUN_DATE).over(key_window).isNull(),
            _CHANGE: ~F.lag(state).over(key_window).eqNullSafe(state),
        }
    )
    end_date = F.coalesce(
        F.lead(RUN_DATE).over(key_window).cast("string"), F.lit(OPEN_END_DATE)
    )
    return flagged_df.filter(F.col(_FIRST_CHANGE) | F.col(_CHANGE)).select(
        *keys,
        *value_cols,
        IS_DELETED,
        _FIRST_CHANGE,
        F.col(RUN_DATE).cast("string").alias(START_DATE),
        end_date.alias(END_DATE),
    )


def _resolve_outcomes(
    open_rows: DataFrame,
    dated_changes: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    overwritten: Sequence[str] = (),
    complete_on: str | None = None,
    small: bool = False,
) -> DataFrame:
    """Compare each open row with its key's first change, and convert the changes into versions.

    An open row that matches the first change is retained instead of a new version, and takes that change's end date.
    """
    value_cols = get_value_columns(open_rows, keys)
    change = F.col(_CHANGE)
    outcome = F.col(OUTCOME)
    tracked_cols = [name for name in value_cols if name not in overwritten]
    first_changes = dated_changes.filter(_FIRST_CHANGE).select(
        *keys, F.struct(*value_cols, IS_DELETED, START_DATE, END_DATE).alias(_CHANGE)
    )
    unmatched_outcome = (
        F.when(has_key(keys), REMOVED).otherwise(AS_IS) if complete_on else AS_IS
    )
    if small:
        joined_df = open_rows.join(F.broadcast(first_changes), list(keys), "left")
    else:
        joined_df = lookup_join(open_rows, first_changes, keys, hot)
    classified_df = joined_df.withColumn(
        OUTCOME,
        F.when(change.isNull(), unmatched_outcome)
        .when(change[IS_DELETED], REMOVED)
        .when(null_safe_equals(tracked_cols, change), UNCHANGED)
        .otherwise(SUPERSEDED),
    )

    is_unchanged = outcome == UNCHANGED
    closing_date = F.coalesce(change[START_DATE], F.lit(complete_on))
    updates = {
        name: F.when(is_unchanged, change[name]).otherwise(F.col(name))
        for name in overwritten
    }
    updates[END_DATE] = (
        F.when(outcome == AS_IS, F.col(END_DATE))
        .when(is_unchanged, change[END_DATE])
        .otherwise(closing_date)
    )
    existing_versions_df = classified_df.withColumns(updates)

    # The second pass covers only keys in the feed. A plain filter or plain grouping keys would allow predicate pushdown
    # below the join, so the two uses of classified_df could no longer share the shuffle that a large feed needs.
    matched_df = classified_df.withColumn(
        "touched__", evaluate_once(change.isNotNull())
    ).filter("touched__")
    key_summary_df = matched_df.groupBy(
        *[F.when(F.col("touched__"), F.col(key)).alias(key) for key in keys]
    ).agg(
        F.count(END_DATE).alias(_OPEN_ROWS),
        F.min(F.when(is_unchanged, F.to_date(START_DATE))).alias(_RETAINED_START),
    )
    new_versions_df = (
        dated_changes.filter(~F.col(IS_DELETED))
        .join(
            F.broadcast(key_summary_df) if small else key_summary_df, list(keys), "left"
        )
        .filter(~F.col(_FIRST_CHANGE) | F.col(_RETAINED_START).isNull())
        .withColumn(
            OUTCOME,
            F.when(F.col(_FIRST_CHANGE) & F.isnull(_OPEN_ROWS), INSERTED).otherwise(
                NEW_VERSION
            ),
        )
    )
    output_cols = [*open_rows.columns, OUTCOME]
    return existing_versions_df.select(*output_cols).unionByName(
        new_versions_df.select(*output_cols)
    )
