"""Export delimited text files for consumers outside the data lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from annals.functions.quoting import quote_name
from annals.storage.formats import delimited_text
from annals.storage.locations import Location

# Spark zero-pads part numbers to five digits, so above this count file names no longer sort in numeric order.
_MAX_SORTED_FILES = 100_000


def write_delimited(
    df: DataFrame, output_dir: str | Location, separator: str, header: bool
) -> None:
    """Overwrite ``output_dir`` with delimited files that round-trip through :func:`read_delimited`.

    The only exception is the empty string, which is read back as null.
    """
    delimited_text(separator, header).writer(df).save(str(output_dir), mode="overwrite")


def write_sorted(
    df: DataFrame,
    order: Sequence[str],
    output_dir: str | Location,
    separator: str = ",",
) -> None:
    """Overwrite ``output_dir`` with headerless files that are globally sorted by ``order`` when read in name order.

    The remaining columns break ties, which spreads the rows of a skewed sort key across multiple tasks.
    """
    sort_columns = [quote_name(name) for name in dict.fromkeys([*order, *df.columns])]
    if (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_SORTED_FILES
    ):
        sorted_df = df.repartitionByRange(
            _MAX_SORTED_FILES, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    else:
        sorted_df = df.orderBy(*sort_columns)
    write_delimited(sorted_df, output_dir, separator, header=False)
