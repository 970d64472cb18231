"""Detect and mitigate data skew caused by hot keys, which have too many rows for a single task.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a shuffle, and
never splits a window. The operators in this library therefore detect hot keys themselves and process them
with a separate plan, while all other keys use the cheapest plan available.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from annals.functions.quoting import quote_name

HOT_KEY_ROWS_SETTING = "spark.annals.minHotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_SALT_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, each with its number of salt buckets.

    Hot keys affect only how work is distributed, never the results, so they can be estimated from a
    sample or from an upstream dataset that is cheaper to scan.
    """

    columns: Sequence[StructField]
    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def renamed(self, names: Sequence[str]) -> HotKeys:
        """Return a copy with the key columns renamed."""
        key_fields = [
            StructField(name, field.dataType)
            for name, field in zip(names, self.columns, strict=True)
        ]
        return HotKeys(key_fields, self.pieces_by_hash)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key and false otherwise."""
        return self._among(self.pieces_by_hash)

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in self.pieces_by_hash.items():
            hashes_by_bucket_count[count].append(key_hash)
        cases = [
            F.when(self._among(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    def _among(self, hashes: Collection[int]) -> Column:
        # A SQL string needs a single JVM call, whereas ``isin`` would make one for each of thousands of values.
        return F.expr(
            f"{_key_hash(self.columns)} IN ({', '.join(map(str, hashes))})"
            if hashes
            else "false"
        )


NO_HOT_KEYS = HotKeys([], {})


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample the key columns to estimate which keys have more rows than an average shuffle partition.

    This threshold means there are never more hot keys than partitions. Null is treated like any other key. Keys
    with fewer than ``spark.annals.minHotKeyRows`` rows are ignored, as they do not justify the overhead.
    """
    min_rows, num_partitions = _get_skew_settings(df)
    min_sampled_rows = min(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
    sample_df = df.select(*keys).sample(min_sampled_rows / min_rows, seed=0)
    key_fields = sample_df.schema.fields
    counts_df = (
        sample_df.selectExpr(f"{_key_hash(key_fields)} AS key")
        .rollup("key")
        .count()
        .filter(f"count > {min_sampled_rows}")
    )
    top_counts = dict(counts_df.orderBy(F.desc("count")).take(num_partitions + 1))
    sample_size = top_counts.pop(None, 0)
    return _assign_salt_buckets(key_fields, top_counts, sample_size / num_partitions)


def find_hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], count_col: str, total_rows: int
) -> HotKeys:
    """Like :func:`find_hot_keys`, using precomputed per-key counts for a table of ``total_rows`` rows."""
    min_rows, num_partitions = _get_skew_settings(counts_df)
    key_fields = [counts_df.schema[key] for key in keys]
    hot_counts_df = counts_df.filter(
        F.col(count_col) > max(min_rows, total_rows / num_partitions)
    ).selectExpr(_key_hash(key_fields), count_col)
    return _assign_salt_buckets(
        key_fields, dict(hot_counts_df.collect()), total_rows / num_partitions
    )


def preaggregate_hot_keys(
    df: DataFrame, hot: HotKeys, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate hot keys with ``agg_fn``, e.g. to one row per day. Other rows pass through without a shuffle."""
    return (
        df.filter(~hot.matches()).unionByName(agg_fn(df.filter(hot.matches())))
        if hot
        else df
    )


def aggregate_and_partition_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``agg_fn(df)`` partitioned by key, so that downstream windows and joins need no shuffle.

    ``agg_fn`` must produce a bounded number of rows per key and be safe to apply twice. Hot keys are
    pre-aggregated with it before each is shuffled to a single task. All other rows are shuffled only once.
    """
    return agg_fn(
        preaggregate_hot_keys(df, find_hot_keys(df, keys), agg_fn).repartition(*keys)
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str], growth: int) -> DataFrame:
    """Repartition by key into ``growth`` times the session's shuffle partition count.

    Use this before operations that expand the data by that factor. AQE would otherwise coalesce partitions
    based on their shuffle size, leaving each task with too much data.
    """
    _, num_partitions = _get_skew_settings(df)
    return df.repartition(growth * num_partitions, *keys)


def _get_skew_settings(df: DataFrame) -> tuple[int, int]:
    """Return the minimum row count for a hot key and the number of shuffle partitions."""
    conf = df.sparkSession.conf
    min_rows = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    adaptive_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min_rows, int(
        adaptive_partitions or conf.get("spark.sql.shuffle.partitions")
    )


def _assign_salt_buckets(
    key_fields: Sequence[StructField],
    counts_by_hash: Mapping[int, int],
    rows_per_partition: float,
) -> HotKeys:
    # Round up to powers of two to limit the number of distinct bucket counts and keep their expression small.
    buckets_by_hash = {
        key_hash: _SALT_BUCKETS_PER_PARTITION
        << math.ceil(math.log2(row_count / rows_per_partition))
        for key_hash, row_count in counts_by_hash.items()
        if row_count > rows_per_partition
    }
    return HotKeys(key_fields, buckets_by_hash)


def _key_hash(key_fields: Sequence[StructField]) -> str:
    """Return SQL that hashes the key. Casts pin the types, as equal numbers of different widths hash differently."""
    cast_exprs = [
        f"try_cast({quote_name(field.name)} AS {field.dataType.simpleString()})"
        for field in key_fields
    ]
    return f"xxhash64({', '.join(cast_exprs)})"
