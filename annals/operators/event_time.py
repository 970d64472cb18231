"""Build history tables ordered by event time rather than arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, date_array, to_utc_date
from annals.functions.versions import END_DATE, OPEN_END_DATE, START_DATE, has_key
from annals.operators.feeds import (
    IS_DELETED,
    FeedLayout,
    get_latest_per_day,
    get_latest_per_key,
)
from annals.operators.frames import collect_distinct_dates
from annals.operators.lookups import lookup_join
from annals.operators.ordering import OrderedScan, next_non_null
from annals.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    repartition_by_key,
)
from annals.storage.scratch import checkpoint

_STATE = "state__"
_DAY = "day__"
_CHANGE_DAY = "change_day__"
_BEFORE = "before__"
_AFTER = "after__"
_NEXT_TIME = "next_time__"
_PIVOT = "pivot__"


def rebuild_by_event_time(
    feed: DataFrame, layout: FeedLayout, event_time: str
) -> DataFrame:
    """Rebuild versions from a full change log, with ``valid_from`` and ``valid_to`` (null while open) timestamps.

    Records with the same key and event time are deduplicated to the latest arrival. A record that leaves
    the values unchanged does not start a new version.
    """
    keys, state = layout.keys, F.col(_STATE)
    valid_df = feed.filter(has_key([*keys, event_time]))
    hot_keys = find_hot_keys(valid_df, keys)
    payload = F.when(~layout.is_delete(), F.struct(*layout.values)).alias("content")
    records = valid_df.select(
        *keys, event_time, layout.arrival, F.struct(payload).alias(_STATE)
    )
    state_changes = (
        OrderedScan(keys, [event_time], before={_BEFORE: _STATE})
        .over(
            records,
            hot_keys,
            untie=lambda df: get_latest_per_key(
                df, [*keys, event_time], [layout.arrival]
            ),
        )
        .filter(~state.eqNullSafe(F.col(_BEFORE)))
        .select(*keys, event_time, _STATE)
    )
    return (
        OrderedScan(keys, [event_time], after={_AFTER: event_time})
        .over(state_changes, hot_keys)
        .filter(state["content"].isNotNull())
        .select(
            *keys,
            f"{_STATE}.content.*",
            F.col(event_time).alias("valid_from"),
            F.col(_AFTER).alias("valid_to"),
        )
    )


def apply_backdated(
    history: DataFrame, feed: DataFrame, layout: FeedLayout, event_time: str
) -> DataFrame:
    """Merge changes into a history table at their UTC effective date, keeping the latest per key and day.

    An existing version is closed at the first change within its interval. The new version ends on the
    next date on which any other version or change of that key starts or ends.
    """
    keys = layout.keys
    value_cols = layout.values
    order = [event_time, layout.arrival]
    records = feed.filter(has_key([*keys, event_time])).select(
        *keys,
        *order,
        to_utc_date(event_time).alias(_DAY),
        F.struct(*value_cols, layout.is_delete().alias(IS_DELETED)).alias(_STATE),
    )
    boundaries = F.explode(F.array(F.to_date(START_DATE), F.to_date(END_DATE)))
    existing_dates = history.filter(has_key(keys)).select(*keys, boundaries.alias(_DAY))
    timeline = get_latest_per_day(
        records.unionByName(existing_dates, allowMissingColumns=True), keys, _DAY, order
    )
    date_window = Window.partitionBy(*keys).orderBy(_DAY)
    is_change = F.isnotnull(_STATE)
    # One pass yields both the new versions and the cutoff dates. Neither needs dates after a key's last change.
    intervals = checkpoint(
        timeline.withColumn(_CHANGE_DAY, F.when(is_change, F.col(_DAY)))
        .select(
            *keys,
            _STATE,
            F.col(_DAY).cast("string").alias(START_DATE),
            F.coalesce(
                F.lead(_DAY).over(date_window).cast("string"), F.lit(OPEN_END_DATE)
            ).alias(END_DATE),
            F.coalesce(_CHANGE_DAY, next_non_null(_CHANGE_DAY, date_window))
            .cast("string")
            .alias(_AFTER),
        )
        .filter(F.isnotnull(_AFTER))
    )
    new_versions = intervals.filter(~F.col(_STATE)[IS_DELETED]).select(
        *keys, f"{_STATE}.*", START_DATE, END_DATE
    )
    cutoff_dates = intervals.select(*keys, START_DATE, _AFTER)
    updated_history = lookup_join(
        history, cutoff_dates, [*keys, START_DATE]
    ).withColumn(END_DATE, F.least(END_DATE, _AFTER))
    return updated_history.select(*history.columns).unionByName(
        new_versions.select(*history.columns)
    )


def build_bitemporal_history(
    feed: DataFrame, layout: FeedLayout, event_time: str, delivery_date_col: str
) -> DataFrame:
    """Build a bitemporal history with each record's valid time (``valid_from``, ``valid_to``) for every
    transaction-time period (``known_from``, ``known_to``).

    A record's ``valid_to`` is set on arrival and changes only when a later delivery adds its immediate successor.
    Each record therefore causes at most two revisions, and nothing is recomputed per delivery.

    Non-skewed keys are shuffled once with their values, and every step reuses that partitioning. Hot keys
    need several shuffles, so their values are joined back at the end.
    """
    keys = layout.keys
    order = [event_time, layout.arrival]
    record_keys = [*layout.keys, layout.arrival]
    valid_df = feed.filter(has_key([*keys, event_time]))
    dates = collect_distinct_dates(feed, delivery_date_col)
    hot_keys = find_hot_keys(valid_df, keys)
    payload = F.struct(*layout.values, F.col(event_time).alias("valid_from"))
    state = F.when(~layout.is_delete(), payload).alias(_STATE)

    # Each task holds its values in two sorts: one to find neighbours, and one to resolve transaction-time periods.
    non_skewed_df = repartition_by_key(
        valid_df.filter(~hot_keys.matches()), keys, growth=2
    ).select(*keys, *order, delivery_date_col, state)
    candidate_ends = _find_candidate_ends(
        non_skewed_df, keys, order, delivery_date_col, dates, NO_HOT_KEYS
    )
    known_periods = _resolve_known_periods(candidate_ends, record_keys, shared=[_STATE])
    if hot_keys:
        skewed_df = valid_df.filter(hot_keys.matches())
        event_times = checkpoint(
            skewed_df.select(*keys, *order, delivery_date_col).distinct()
        ).withColumn(_STATE, F.lit(None))
        candidate_ends = _find_candidate_ends(
            event_times, keys, order, delivery_date_col, dates, hot_keys
        )
        # An entire delivery may follow a single record, so reduce to one candidate end per record and day.
        daily_ends = candidate_ends.groupBy(*record_keys, "known_from").agg(
            F.min("valid_to").alias("valid_to")
        )
        states = skewed_df.select(*record_keys, state).dropDuplicates(record_keys)
        known_periods = known_periods.unionByName(
            _resolve_known_periods(daily_ends, record_keys).join(states, record_keys)
        )
    return (
        known_periods.filter(F.isnotnull(_STATE))
        .select(
            layout.arrival, *keys, f"{_STATE}.*", "valid_to", "known_from", "known_to"
        )
        .filter(~F.col("valid_to").eqNullSafe(F.col("valid_from")))
    )


def _resolve_known_periods(
    candidate_ends: DataFrame, record_keys: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Keep each record's first candidate end and every later one that lowers ``valid_to``, and add ``known_to``.

    The ``shared`` columns are populated in one row per record and are propagated to its other rows.
    """
    delivery_window = Window.partitionBy(*record_keys).orderBy(
        "known_from", F.asc_nulls_last("valid_to")
    )
    record_window = delivery_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_min_end = F.min("valid_to").over(
        delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_earlier = F.coalesce(
        F.col("valid_to") < previous_min_end, F.isnotnull("valid_to")
    )
    new_cols = {
        name: F.first(name, ignorenulls=True).over(record_window) for name in shared
    }
    new_cols["moved__"] = (F.row_number().over(delivery_window) == 1) | is_earlier
    return (
        candidate_ends.withColumns(new_cols)
        .filter("moved__")
        .withColumn("known_to", F.lead("known_from").over(delivery_window))
    )


def _find_candidate_ends(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    date_col: str,
    dates: Sequence[DateLike],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return upper bounds on each record's end time (``valid_to``), each applying from ``known_from`` onwards.

    The result includes every end time a record ever has. One row per record carries its ``state__``.
    """
    event_time, arrival = order
    # Duplicates of a record sort next to each other and must not close each other's interval.
    is_last_duplicate = ~F.col(_AFTER).eqNullSafe(F.col(arrival))
    has_candidate_end = F.col(date_col).eqNullSafe(F.col(_PIVOT)) | F.isnotnull(
        _NEXT_TIME
    )
    current_end = F.struct(
        F.when(is_last_duplicate & has_candidate_end, F.col(arrival)).alias(arrival),
        F.col(_NEXT_TIME).alias("valid_to"),
        _STATE,
    )
    previous_end = F.struct(
        F.nullif(_BEFORE, arrival).alias(arrival),
        F.col(event_time).alias("valid_to"),
        F.lit(None).alias(_STATE),
    )
    return (
        _find_neighbours_at_arrival(records, keys, order, date_col, dates, hot_keys)
        .select(
            *keys,
            F.inline(F.array(current_end, previous_end)),
            F.col(date_col).alias("known_from"),
        )
        .filter(F.isnotnull(arrival))
    )


def _find_neighbours_at_arrival(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    date_col: str,
    dates: Sequence[DateLike],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return candidate predecessor and successor pairs in ``order`` for each record, as of its delivery date.
    The candidates always include the nearest neighbour on each side.

    Each record is replicated to the pivot dates that a binary search for its delivery date visits. At each pivot,
    records delivered on or after it are matched against records delivered on or before it. Any two deliveries
    share a pivot that lies between them, so a record is matched against exactly the deliveries up to its own,
    using at most one row per search level instead of one per delivery.
    """
    event_time, arrival = order
    calendar = date_array(dates)
    delivery_date = F.col(date_col)
    pivot = F.col(_PIVOT)
    # The 1-based pivot positions at each level are the odd multiples of 2 ** level.
    pivot_position = F.expr(
        "int(shiftleft(shiftright(delivery__, level__) | 1, level__))"
    )
    is_on_search_path = F.expr("delivery__ % shiftleft(1, level__) != 0") & (
        pivot_position <= len(dates)
    )
    is_lowest_level = F.col("level__") == 0
    is_at_pivot = delivery_date.eqNullSafe(pivot)
    is_visible = is_at_pivot | (delivery_date < pivot)
    replicated_df = (
        records.withColumn("delivery__", F.array_position(calendar, delivery_date))
        .withColumn(
            "level__",
            F.explode(F.sequence(F.lit(0), F.lit((len(dates) // 2).bit_length()))),
        )
        .filter(is_lowest_level | is_on_search_path)
        .withColumn(
            _PIVOT,
            F.when(is_lowest_level, delivery_date).otherwise(
                F.get(calendar, pivot_position - 1)
            ),
        )
        .withColumn("seen__", F.when(is_visible, F.col(arrival)))
        .withColumn("seen_time__", F.when(is_visible, F.col(event_time)))
        .withColumn(_STATE, F.when(is_at_pivot, F.col(_STATE)))
        .drop("delivery__", "level__")
    )
    lead_cols = {_AFTER: "seen__", _NEXT_TIME: "seen_time__"}
    scan = OrderedScan(
        [*keys, _PIVOT], order, before={_BEFORE: "seen__"}, after=lead_cols
    )
    return scan.over(replicated_df, hot_keys).filter(
        is_at_pivot | (delivery_date > pivot)
    )
