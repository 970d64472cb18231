"""Point-in-time queries over an SCD Type 2 history.

A stored history may contain overlapping versions. When several cover the same day, the effective version is the
greatest by start date, end date and then the value columns in table order. Rows with a null key belong to no entity.

Per-key windows run only after deduplicating to one row per key and day, so their size is bounded by the number
of days regardless of how many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.dates import DAY_NUMBER_BITS, DateLike, day_number, iso_day
from annals.functions.versions import (
    END_DATE,
    OPEN_END_DATE,
    START_DATE,
    has_key,
    has_positive_duration,
    is_effective_on,
    is_open,
    get_value_columns,
)
from annals.operators.feeds import CdcFlags, get_latest_per_day, get_latest_per_key
from annals.operators.lookups import SALT, replicate_for_salts, add_salt
from annals.operators.ordering import next_non_null, previous_non_null
from annals.operators.skew import find_hot_keys, preaggregate_hot_keys

VERSION = "version__"
COVERAGE = "coverage__"

_SPAN_START = "from__"
_SPAN_END = "until__"
_SPAN = "span__"


def get_current_view(history: DataFrame) -> DataFrame:
    """Return the open rows exactly as stored, without the end date column."""
    return history.filter(is_open()).drop(END_DATE)


def get_current_rows(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the open row with the latest start date for each key."""
    return _get_latest_versions(history.filter(is_open()), keys)


def as_of(history: DataFrame, keys: Sequence[str], day: DateLike) -> DataFrame:
    """Return the version of each key that is effective on ``day``."""
    return _get_latest_versions(history.filter(is_effective_on(day)), keys)


def get_effective_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the versions effective on their own start date, partitioned by key. No others are ever effective."""
    valid_df = history.filter(has_key(keys) & has_positive_duration())
    return get_latest_per_day(
        valid_df, keys, START_DATE, [END_DATE, *get_value_columns(history, keys)]
    )


def diff_between(
    history: DataFrame, keys: Sequence[str], old_day: DateLike, new_day: DateLike
) -> DataFrame:
    """Return the keys added, removed or changed between two days, with their ``old_`` and ``new_`` values."""
    value_columns = get_value_columns(history, keys)
    version = F.struct(START_DATE, END_DATE, F.struct(*value_columns).alias("content"))
    sides = {"old": old_day, "new": new_day}
    paired_df = (
        history.filter(
            has_key(keys) & (is_effective_on(old_day) | is_effective_on(new_day))
        )
        .groupBy(*keys)
        .agg(
            *[
                F.max(F.when(is_effective_on(day), version))["content"].alias(
                    f"{side}__"
                )
                for side, day in sides.items()
            ]
        )
    )
    old, new = F.col("old__"), F.col("new__")
    return paired_df.filter(~old.eqNullSafe(new)).select(
        *keys,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        *[
            F.col(f"{side}__")[name].alias(f"{side}_{name}")
            for side in sides
            for name in value_columns
        ],
    )


def build_month_end_snapshots(
    history: DataFrame, keys: Sequence[str], first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Return each key's values on every ``month_end`` from ``first_day`` through ``last_day``."""
    range_start = F.greatest(
        F.to_date(_SPAN_START), F.to_date(F.lit(iso_day(first_day)))
    )
    range_end = F.least(F.to_date(_SPAN_END), F.date_add(F.lit(iso_day(last_day)), 1))
    # A date range contains one month end per month boundary, up to and including its exclusive end date.
    month_end_count = (
        (F.year(range_end) - F.year(range_start)) * 12
        + F.month(range_end)
        - F.month(range_start)
    )
    return (
        _build_effective_spans(
            history.filter(
                (F.col(START_DATE) <= iso_day(last_day))
                & (F.col(END_DATE) > iso_day(first_day))
            ),
            keys,
        )
        .filter(month_end_count > 0)
        .withColumn("month__", F.explode(F.sequence(F.lit(0), month_end_count - 1)))
        .select(
            F.last_day(F.add_months(range_start, F.col("month__"))).alias("month_end"),
            *keys,
            *_fields(VERSION, get_value_columns(history, keys)),
        )
    )


def to_change_feed(
    history: DataFrame, keys: Sequence[str], flags: CdcFlags = CdcFlags()
) -> DataFrame:
    """Return a CDC feed of dated inserts, updates and deletes that reproduces each key's daily values on replay."""
    values = _fields(VERSION, get_value_columns(history, keys))
    span_window = Window.partitionBy(*keys).orderBy(_SPAN_START)
    value_struct = F.struct(*values)
    is_contiguous = F.lag(_SPAN_END).over(span_window).eqNullSafe(F.col(_SPAN_START))
    start_flag = F.when(~is_contiguous, flags.insert).when(
        F.lag(value_struct).over(span_window) != value_struct, flags.update
    )
    end_flag = F.when(
        F.lead(_SPAN_START, 1, OPEN_END_DATE).over(span_window) != F.col(_SPAN_END),
        flags.delete,
    )
    events = F.array(
        F.struct(
            F.to_date(_SPAN_START).alias("change_date"), start_flag.alias(flags.column)
        ),
        F.struct(
            F.to_date(_SPAN_END).alias("change_date"), end_flag.alias(flags.column)
        ),
    )
    return (
        _build_effective_spans(history, keys)
        .withColumn("events__", events)
        .select(*keys, F.inline("events__"), *values)
        .filter(F.col(flags.column).isNotNull())
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_column: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Join each fact to the version that is effective on the date in ``date_column``.

    ``version__`` is a struct of the version's dates and values, or null. ``coverage__`` is ``in_force`` or the
    reason there is no match: ``unknown_key``, ``before_first``, ``in_gap``, ``after_last``, or null for a null
    key or date. Each fact yields exactly one row, except that ``drop_copies`` deduplicates identical facts.

    Facts and versions are unioned and sorted per key, which avoids pairing a fact with versions from other dates.
    The facts of a hot key are salted into several buckets, and that key's versions are replicated to each bucket.
    """
    hot_keys = find_hot_keys(facts, keys)
    spans = _build_effective_spans(history, keys)
    if not hot_keys:
        return _match_facts_to_spans(facts, spans, keys, date_column, drop_copies)
    if drop_copies:
        salt = F.pmod(F.xxhash64(*facts.columns), hot_keys.pieces())
        salted_df = preaggregate_hot_keys(
            facts, hot_keys, DataFrame.distinct
        ).withColumn(SALT, salt)
    else:
        salted_df = add_salt(facts, hot_keys)
    return _match_facts_to_spans(
        salted_df,
        replicate_for_salts(spans, hot_keys),
        [*keys, SALT],
        date_column,
        drop_copies,
    ).drop(SALT)


def point_in_time_join_aggregated(
    aggregated_df: DataFrame, history: DataFrame, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Like :func:`point_in_time_join`, for input whose hot keys are already aggregated to a few rows per day."""
    return _match_facts_to_spans(
        aggregated_df, _build_effective_spans(history, keys), keys, date_column
    )


def _match_facts_to_spans(
    facts: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    date_column: str,
    drop_copies: bool = False,
) -> DataFrame:
    span_markers = spans.select(
        *keys,
        F.to_date(_SPAN_START).alias(date_column),
        F.struct(F.to_date(_SPAN_END).alias(_SPAN_END), VERSION).alias(_SPAN),
    )
    dedup_columns = (
        [name for name in facts.columns if name not in (*keys, date_column)]
        if drop_copies
        else []
    )
    is_fact = F.isnull(_SPAN)
    latest_span = F.col("begun__")
    has_next_span = F.isnotnull("ahead__")
    match_window = Window.partitionBy(*keys).orderBy(
        date_column, F.desc("is_span__"), *dedup_columns
    )
    row_struct = F.struct(date_column, "is_span__", *dedup_columns)
    is_duplicate = (
        F.lag(row_struct).over(match_window).eqNullSafe(row_struct)
        if drop_copies
        else F.lit(False)
    )
    is_covered = F.col(date_column) < latest_span[_SPAN_END]
    coverage = (
        F.when(~has_key([*keys, date_column]), None)
        .when(is_covered, "in_force")
        .when(
            latest_span.isNull(),
            F.when(has_next_span, "before_first").otherwise("unknown_key"),
        )
        .when(has_next_span, "in_gap")
        .otherwise("after_last")
    )
    window_columns = {
        "begun__": previous_non_null(_SPAN, match_window),
        "ahead__": next_non_null("is_span__", match_window),
        "is_copy__": is_duplicate,
    }
    return (
        facts.unionByName(
            span_markers.withColumn("is_span__", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(window_columns)
        .filter(is_fact & ~F.col("is_copy__"))
        .select(
            *facts.columns,
            F.when(is_covered, latest_span[VERSION]).alias(VERSION),
            coverage.alias(COVERAGE),
        )
    )


def _get_latest_versions(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return get_latest_per_key(
        candidates.filter(has_key(keys)),
        keys,
        [START_DATE, END_DATE, *get_value_columns(candidates, keys)],
    )


def _fields(struct_column: str, field_names: Sequence[str]) -> list[Column]:
    return [F.col(struct_column)[name].alias(name) for name in field_names]


def _build_effective_spans(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's history into non-overlapping date spans, each with its effective version.

    Runs a sweep line over the versions' start and end dates. At each boundary, the most recently started version
    is effective unless it has ended, in which case an earlier overlapping version may become effective again.
    """
    span_start = F.col(_SPAN_START)
    end_date = F.col(END_DATE)
    next_start = F.col("next_start__")
    start_window = Window.partitionBy(*keys).orderBy(START_DATE)
    # Only a version that ends after its successor can be a fallback, so a valid history has no levels at all.
    level = F.when(
        end_date > F.lead(END_DATE).over(start_window),
        F.length(F.bin(day_number(START_DATE).bitwiseXOR(day_number(END_DATE)))) - 1,
    )
    key_window = start_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries = (
        get_effective_versions(history, keys)
        .withColumns(
            {
                "next_start__": F.lead(START_DATE, 1, OPEN_END_DATE).over(start_window),
                "level__": level,
            }
        )
        .withColumn(
            "levels__", F.bit_or(F.expr("shiftleft(1, level__)")).over(key_window)
        )
        .withColumn(
            VERSION, F.struct(START_DATE, END_DATE, *get_value_columns(history, keys))
        )
        .withColumn(
            _SPAN_START,
            F.explode(
                F.when(end_date == next_start, F.array(START_DATE)).otherwise(
                    F.array(START_DATE, END_DATE)
                )
            ),
        )
    )
    # When several rows share a boundary date, only the last one gets a non-empty span.
    boundary_window = Window.partitionBy(*keys).orderBy(
        _SPAN_START, F.isnotnull(VERSION), F.col("beneath__")[START_DATE]
    )
    latest_version = F.coalesce(VERSION, previous_non_null(VERSION, boundary_window))
    effective_version = F.when(
        latest_version[END_DATE] > span_start, latest_version
    ).otherwise(F.col("beneath__"))
    return (
        _with_fallback_version(boundaries, keys)
        .select(
            *keys,
            _SPAN_START,
            F.lead(_SPAN_START, 1, OPEN_END_DATE)
            .over(boundary_window)
            .alias(_SPAN_END),
            effective_version.alias(VERSION),
        )
        .filter(F.isnotnull(VERSION) & (span_start < F.col(_SPAN_END)))
    )


def _with_fallback_version(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return start boundaries with their version, and end boundaries with the latest active fallback in ``beneath__``.

    Dates are bucketed into blocks of 2**level days. A version's level is the highest at which its start and end
    fall in different blocks: an even block and the next odd one. The version covers a suffix of the even block and
    a prefix of the odd block. A single running maximum, ascending in even blocks and descending in odd ones,
    therefore finds the version for any date. Each end boundary emits one query row per level used by its key.
    """
    is_start = F.col(_SPAN_START) == F.col(START_DATE)
    day_index = day_number(_SPAN_START)
    level = F.col("level__")
    key_levels = F.expr(
        f"filter(sequence(0, {DAY_NUMBER_BITS - 1}), level -> getbit(levels__, level) = 1)"
    )
    query_levels = F.when(~is_start & F.isnotnull("levels__"), key_levels).otherwise(
        F.array(F.lit(-1))
    )
    is_candidate = F.col("place__") == 0
    block = F.expr("shiftright(number__, level__)")
    is_odd = block % 2 == 1
    # End dates are exclusive, so in descending blocks a date's query rows sort before its candidate rows.
    block_window = Window.partitionBy(*keys, level, block).orderBy(
        F.when(is_odd, -F.col("number__")).otherwise(F.col("number__")),
        is_odd == is_candidate,
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        boundaries.select(
            *keys,
            _SPAN_START,
            START_DATE,
            VERSION,
            day_index.alias("number__"),
            F.posexplode(F.array_prepend(query_levels, level)).alias(
                "place__", "level__"
            ),
        )
        .filter(level.isNotNull())
        .withColumn(VERSION, F.when(is_candidate | is_start, F.col(VERSION)))
        .withColumn(
            "beneath__",
            F.max(F.when(is_candidate, F.col(VERSION))).over(running_window),
        )
        .filter(~is_candidate)
    )
