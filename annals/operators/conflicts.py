"""Detect keys with conflicting records when there is no ordering to determine which takes precedence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from annals.functions.versions import has_key
from annals.operators.lookups import SizedLookup, estimate_row_bytes
from annals.operators.skew import find_hot_keys_from_counts
from annals.storage.scratch import checkpoint

IS_CONFLICTING = "conflicting__"

_ROWS = "rows__"


@dataclass(frozen=True)
class ConflictResult:
    """``agreed`` has one row per conflict-free non-null key, and ``agreed_bytes`` is its estimated broadcast size.
    ``marked`` has all ``row_count`` input rows, with ``conflicting__`` true where a non-null key has a conflict.
    """

    agreed: DataFrame
    agreed_bytes: int
    marked: DataFrame
    row_count: int


def find_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> ConflictResult:
    """Find keys whose rows differ in any of ``compare_columns``, using null-safe equality.

    Each ``agreed`` row has the keys, ``compare_columns`` and the maximum of ``extra_columns``, compared as a struct.

    Both outputs share a single eagerly evaluated aggregation, which also measures the size of the conflicting keys.
    If there are few of them, as is typical, the rows are flagged without a shuffle.
    """
    min_row = F.min(F.struct(*compare_columns))
    max_row = F.max(F.struct(*compare_columns, *extra_columns))
    observation = Observation()
    values_differ = min_row != (
        max_row.dropFields(*extra_columns) if extra_columns else max_row
    )
    is_consistent = has_key(keys) & ~F.col(IS_CONFLICTING)
    key_summary = checkpoint(
        df.groupBy(*keys)
        .agg(
            max_row.alias("row__"),
            (has_key(keys) & values_differ).alias(IS_CONFLICTING),
            F.count("*").alias(_ROWS),
        )
        .observe(
            observation,
            F.zeroifnull(F.sum(_ROWS)).alias("rows"),
            F.zeroifnull(
                F.sum(F.when(F.col(IS_CONFLICTING), estimate_row_bytes(keys)))
            ).alias("conflict_size"),
            F.zeroifnull(
                F.sum(F.when(is_consistent, estimate_row_bytes([*keys, "row__"])))
            ).alias("agreed_size"),
        )
    )
    row_count = observation.get["rows"]

    conflicts = SizedLookup(
        key_summary.filter(IS_CONFLICTING).select(*keys, IS_CONFLICTING),
        keys,
        observation.get["conflict_size"],
    )
    hot_keys = (
        None
        if conflicts.is_small
        else find_hot_keys_from_counts(key_summary, keys, _ROWS, row_count)
    )
    flagged = conflicts.join(df, hot_keys).fillna({IS_CONFLICTING: False})
    return ConflictResult(
        key_summary.filter(is_consistent).select(*keys, "row__.*"),
        observation.get["agreed_size"],
        flagged,
        row_count,
    )
