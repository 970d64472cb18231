"""Skew-tolerant left joins to lookup tables with at most one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from annals.operators.skew import HotKeys, find_hot_keys
from annals.storage.scratch import checkpoint

SALT = "salt__"

BROADCAST_BYTES_CONF_KEY = "spark.annals.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Per-entry memory overhead of a broadcast hash table, excluding the values.
_OVERHEAD_BYTES_PER_ENTRY = 64
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table of any size. If omitted, ``hot_keys`` are detected by sampling ``df``.

    Rows with a hot key are salted across several tasks, and only the lookup rows for those keys are
    replicated per salt. Without hot keys this is a plain join.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup_df, list(keys), "left")
    return (
        add_salt(df, hot_keys)
        .join(replicate_for_salts(lookup_df, hot_keys), [*keys, SALT], "left")
        .drop(SALT)
    )


def replicate_for_salts(lookup_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replicate each row once for every possible ``salt__`` value of its key."""
    return lookup_df.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), hot_keys.pieces() - 1))
    )


def add_salt(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deal the rows of hot keys out to their pieces by position, which parts identical rows too.

    Each task sorts those rows first. A lost task therefore deals them out the same way when it reruns, in
    whatever order its input then arrives. All other rows pass unsorted.
    """
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), hot_keys.pieces()).cast(
        "int"
    )
    # Serialize to JSON so that the sort works for any column name and type, including maps.
    row_json = F.to_json(
        F.struct("*"),
        dict.fromkeys(("timestampFormat", "timestampNTZFormat"), _TIMESTAMP_FORMAT),
    )
    sorted_hot_df = (
        df.filter(hot_keys.matches())
        .withColumn(SALT, F.xxhash64(row_json))
        .sortWithinPartitions(SALT)
    )
    return (
        df.filter(~hot_keys.matches())
        .withColumn(SALT, F.lit(0))
        .union(sorted_hot_df.withColumn(SALT, salt))
    )


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size, in bytes, of a broadcast row with these columns."""
    return (
        F.octet_length(F.struct(*columns).cast("string"))
        + 8 * len(columns)
        + _OVERHEAD_BYTES_PER_ENTRY
    )


@dataclass(frozen=True)
class SizedLookup:
    """A materialized lookup table whose ``size`` is the sum of :func:`estimate_row_bytes` over its rows.

    The planner assumes a filtered or aggregated table is as large as its input, and learns the actual size
    only after shuffling the other side of the join. Measuring the size up front avoids that shuffle.
    """

    entries: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> SizedLookup:
        """Checkpoint ``lookup_df`` to shared storage, measuring its size in the same pass."""
        observation = Observation()
        checkpointed_df = checkpoint(
            lookup_df.observe(
                observation, F.sum(estimate_row_bytes(lookup_df.columns)).alias("size")
            )
        )
        return cls(checkpointed_df, keys, observation.get["size"] or 0)

    @property
    def is_small(self) -> bool:
        """Whether the lookup table fits within ``spark.annals.maxBroadcastBytes``."""
        limit = self.entries.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size <= int(limit)

    def join(self, df: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
        """Left-join ``df`` to the lookup table, broadcasting the table if it fits and using :func:`lookup_join` if not."""
        if self.is_small:
            return df.join(F.broadcast(self.entries), list(self.keys), "left")
        return lookup_join(df, self.entries, self.keys, hot_keys)
