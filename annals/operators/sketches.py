"""Approximate aggregations and sampling that scale to large tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from annals.functions.versions import END_DATE, START_DATE, has_key, is_open

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_HLL_BITS = 14
_QUANTILE_ACCURACY = 1_000
_MERGE_GROUPS = 256
_SAMPLE_SEED = 20_240_305


def build_distinct_sketches(
    df: DataFrame, date_col: str, columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return the daily ``row_count`` and a daily HyperLogLog sketch of each column in ``columns_by_alias``."""
    sketches = [
        F.hll_sketch_agg(column, _HLL_BITS).alias(name)
        for name, column in columns_by_alias.items()
    ]
    return df.groupBy(date_col).agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct(sketches_df: DataFrame, date_col: str) -> DataFrame:
    """Estimate distinct counts per ``period`` (day, month and ``all``) from :func:`build_distinct_sketches` output."""
    periods = F.array(
        F.date_format(date_col, "yyyy-MM-dd"), F.date_format(date_col, "yyyy-MM")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
        for name in sketches_df.columns
        if name not in (date_col, "row_count")
    ]
    agg_exprs = [F.zeroifnull(F.sum("row_count")).alias("row_count"), *estimates]
    per_period_df = (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*agg_exprs)
    )
    return per_period_df.unionByName(
        sketches_df.agg(*agg_exprs).withColumn("period", F.lit("all"))
    )


def compute_lifetime_quantiles(
    history: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Count the closed ``versions`` per ``closed_month`` and estimate percentiles of their duration in days."""
    closed_df = history.filter(~is_open() & (F.col(START_DATE) <= F.col(END_DATE)))
    quantiles = F.percentile_approx(
        F.datediff(END_DATE, START_DATE),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return closed_df.groupBy(F.substring(END_DATE, 1, 7).alias("closed_month")).agg(
        F.count("*").alias("versions"),
        *[quantiles[index].alias(f"p{p}_days") for index, p in enumerate(percentiles)],
    )


def find_heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return the most frequent non-null keys with their ``estimated_rows``.

    Includes every key with at least ``share`` of the rows and none with less than ``share / 2``. The
    estimation error is at most ``share / 10`` of all rows.

    Each task builds a frequent-items sketch of bounded size. Only the sketches are shuffled, into a fixed
    number of groups, and the top-k counts from each group are summed.
    """
    top_k = math.ceil(20 / share)
    top_items_df = (
        df.filter(F.col(key).isNotNull())
        .select(
            F.col(key).alias("item"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k(item, {top_k}, {4 * top_k})").alias("leading"),
            F.count("*").alias("rows"),
        )
    )
    return (
        top_items_df.withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
        .select("all_rows", F.inline("leading"))
        .groupBy(F.col("item").alias(key), "all_rows")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("all_rows"))
        .drop("all_rows")
    )


def in_key_sample(keys: Sequence[str], fraction: float) -> Column:
    """Return a predicate that samples about ``fraction`` of the non-null keys. Sampling depends only on the
    key's hash, so it is consistent across tables and runs."""
    key_hash = F.xxhash64(
        F.lit(_SAMPLE_SEED), *[F.col(key).cast("string") for key in keys]
    )
    return has_key(keys) & (F.shiftrightunsigned(key_hash, 11) < fraction * 2**53)
