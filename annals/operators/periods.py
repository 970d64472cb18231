"""Interval joins between history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from annals.functions.dates import DAY_NUMBER_BITS, day_number
from annals.functions.versions import (
    END_DATE,
    START_DATE,
    all_of,
    has_key,
    has_positive_duration,
    get_value_columns,
)
from annals.operators.lookups import (
    SALT,
    SizedLookup,
    replicate_for_salts,
    lookup_join,
    add_salt,
)
from annals.operators.ordering import deduplicate_sorted
from annals.operators.skew import HotKeys, find_hot_keys
from annals.operators.timeline import VERSION
from annals.storage.scratch import checkpoint

MAX_VERSIONS_COMPARED = 64

_HAS_MANY_VERSIONS = "crowded__"
_NODE = "node__"


def interval_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Left join each row to every distinct overlapping ``version__`` of its key, clipping its dates to the overlap.

    Both sides have ``start_date__`` and ``end_date__``. Unmatched rows keep their interval and get a null
    version. ``hot`` holds the hot keys of ``df``, if already known.

    Keys with few versions are joined by pairwise comparison. The others use a segment tree over dates, which
    yields only the overlapping pairs. If there are any such keys or any hot keys, ``df`` is checkpointed first,
    and versions that end on or before its earliest start date are pruned before the join.
    """
    versions = history.filter(has_key(keys) & has_positive_duration())
    key_flags_df = versions.groupBy(*keys).agg(
        (F.count("*") > MAX_VERSIONS_COMPARED).alias(_HAS_MANY_VERSIONS)
    )
    many_version_keys = SizedLookup.of(key_flags_df.filter(_HAS_MANY_VERSIONS), keys)
    hot = find_hot_keys(df, keys) if hot is None else hot
    if hot or many_version_keys.size:
        df, min_start = _materialize_with_min_start(df)
        if min_start is not None:
            versions = versions.filter(F.col(END_DATE) > min_start)
    if many_version_keys.size:
        flagged_dfs = many_version_keys.join(df, hot), many_version_keys.join(versions)
        pairwise_dfs, tree_dfs = (
            [
                side.filter(predicate(_HAS_MANY_VERSIONS)).drop(_HAS_MANY_VERSIONS)
                for side in flagged_dfs
            ]
            for predicate in (F.isnull, F.isnotnull)
        )
        joined_df = _join_by_comparison(*pairwise_dfs, keys, hot).unionByName(
            _join_by_segment_tree(*tree_dfs, keys)
        )
    else:
        joined_df = _join_by_comparison(df, versions, keys, hot)
    version = F.col(VERSION)
    return joined_df.withColumns(
        {
            START_DATE: F.greatest(START_DATE, version[START_DATE]),
            END_DATE: F.least(END_DATE, version[END_DATE]),
        }
    )


def _materialize_with_min_start(df: DataFrame) -> tuple[DataFrame, str | None]:
    """Checkpoint ``df`` and observe its minimum start date in the same pass (``None`` if any start date is null)."""
    observation = Observation()
    min_start = F.when(F.every(F.isnotnull(START_DATE)), F.min(START_DATE))
    checkpointed_df = checkpoint(df.observe(observation, min_start.alias("first_day")))
    return checkpointed_df, observation.get["first_day"]


def _get_version_columns(versions: DataFrame, keys: Sequence[str]) -> list[str]:
    return [START_DATE, END_DATE, *get_value_columns(versions, keys)]


def _join_by_comparison(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    input_cols = df.columns
    version_cols = _get_version_columns(versions, keys)
    join_keys = [*keys, SALT] if hot else keys
    if hot:
        df = add_salt(df, hot)
        versions = replicate_for_salts(versions, hot)
    # These keys have few versions, even counting duplicates, so deduplication can reuse the join's shuffle and sort.
    versions = deduplicate_sorted(versions, join_keys, version_cols).select(
        *join_keys, F.struct(*version_cols).alias(VERSION)
    )
    right_df = versions.select(
        VERSION, *[F.col(name).alias(f"partner_{name}__") for name in join_keys]
    )
    overlaps = F.greatest(START_DATE, F.col(VERSION)[START_DATE]) < F.least(
        END_DATE, F.col(VERSION)[END_DATE]
    )
    keys_match = all_of(F.col(name) == F.col(f"partner_{name}__") for name in join_keys)
    return df.join(right_df, keys_match & overlaps, "left").select(*input_cols, VERSION)


def _join_by_segment_tree(
    df: DataFrame, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match overlapping intervals with an equi-join on the nodes of a segment tree over dates.

    Two intervals overlap if one starts within the other. An interval decomposes into a few complete subtrees, and
    contains a day if one of their roots is an ancestor of that day. Negated node IDs distinguish the case where
    the row starts strictly later than the version.
    """
    versions = versions.distinct().select(
        *keys, F.struct(*_get_version_columns(versions, keys)).alias(VERSION)
    )
    join_keys = [*keys, START_DATE, END_DATE]
    start = day_number(START_DATE)
    version_start, version_end = (
        day_number(F.col(VERSION)[name]) for name in (START_DATE, END_DATE)
    )
    intervals_df = df.filter(has_positive_duration()).select(*join_keys).distinct()
    interval_nodes = F.concat(
        _covering_subtrees(start, day_number(END_DATE)),
        F.transform(_ancestors(start), lambda node: -node),
    )
    later_start_nodes = F.transform(
        _covering_subtrees(version_start + 1, version_end), lambda node: -node
    )
    version_nodes = F.concat(_ancestors(version_start), later_start_nodes)
    matches_df = intervals_df.withColumn(_NODE, F.explode(interval_nodes)).join(
        versions.withColumn(_NODE, F.explode(version_nodes)), [*keys, _NODE]
    )
    return lookup_join(df, matches_df.select(*join_keys, VERSION), join_keys)


def _ancestor(day: Column, height: Column) -> Column:
    """Return the ancestor of ``day`` at ``height`` as a heap index: the root is 1, and n has children 2n and 2n + 1."""
    return F.call_function("shiftright", day + (1 << DAY_NUMBER_BITS), height)


def _ancestors(day: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(DAY_NUMBER_BITS)),
        lambda height: _ancestor(day, height),
    )


def _covering_subtrees(start: Column, end: Column) -> Column:
    """Return the roots of the maximal subtrees within ``[start, end)``, at most two per height."""

    def get_boundary_nodes(height: Column) -> Column:
        left = _ancestor(start - 1, height) + 1
        right = _ancestor(end, height)
        is_nonempty = left < right
        return F.array(
            F.when(is_nonempty & (left % 2 == 1), left),
            F.when(is_nonempty & (right % 2 == 1), right - 1),
        )

    return F.array_compact(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(DAY_NUMBER_BITS)), get_boundary_nodes
            )
        )
    )
