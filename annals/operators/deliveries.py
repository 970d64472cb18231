"""Validation checks for delivered files. Input has one row per line: ``file_id``, 1-based ``line_no`` and ``line``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.text import is_blank, split_fields
from annals.operators.lines import LINE, REASON, RECORD, LineParser
from annals.operators.lookups import lookup_join
from annals.storage.scratch import checkpoint

_FINGERPRINT_WORDS = 4


def check_headers(lines: DataFrame, schema: StructType, separator: str) -> DataFrame:
    """Compare each file's header with the schema's column names, ignoring case and surrounding spaces.

    ``status`` is ``ok``, ``reordered`` or ``different``. Fields are parsed by position, so only ``ok`` is safe to load.
    """
    is_header = F.col("line_no") == 1
    expected = F.lit([name.lower() for name in schema.names])
    actual = F.transform(
        split_fields(F.col(LINE), separator), lambda name: F.lower(F.trim(name))
    )
    status = (
        F.when(actual == expected, "ok")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    # Group by the header text (null for other lines) so that the large aggregation remains a hash aggregate.
    record_counts = lines.groupBy(
        "file_id", F.when(is_header, F.col(LINE)).alias("header")
    ).agg(F.count_if(~is_header & ~is_blank(LINE)).alias("records"))
    files = record_counts.groupBy("file_id").agg(
        F.max("header").alias(LINE), F.sum("records").alias("records")
    )
    missing = F.array_join(F.array_except(expected, actual), ",")
    return files.select(
        "file_id", status.alias("status"), missing.alias("missing_columns"), "records"
    )


def compute_control_totals(
    lines: DataFrame, parser: LineParser, key_col: str, amount_col: str
) -> DataFrame:
    """Return each file's line counts by category, plus the distinct key count and total amount of its valid lines."""
    is_blank_line = is_blank(LINE)
    is_valid = ~is_blank_line & F.isnull(REASON)
    totals_per_key = (
        parser.parse(lines, keep_blank=True)
        .groupBy("file_id", F.when(is_valid, F.col(RECORD)[key_col]).alias("key"))
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if(is_blank_line).alias("blank_lines"),
            F.count_if(is_valid).alias("good_lines"),
            F.count_if(~is_blank_line & ~is_valid).alias("bad_lines"),
            F.sum(F.when(is_valid, F.col(RECORD)[amount_col])).alias("amount"),
        )
    )
    return totals_per_key.groupBy("file_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("total_lines", "blank_lines", "good_lines", "bad_lines")
        ],
        F.count("key").alias(f"{key_col}s"),
        F.sum("amount").alias(f"{amount_col}_total"),
    )


def times_replaced(lines: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """For each file, count the later files with the same ``partition_cols`` (e.g. date and name) as ``times_replaced``."""
    latest_first = Window.partitionBy(*partition_cols).orderBy(F.desc("file_id"))
    files = lines.select("file_id", *partition_cols).distinct()
    return files.select(
        "file_id", (F.row_number().over(latest_first) - 1).alias("times_replaced")
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file with the same lines in the same order, and flag duplicates.

    A file's fingerprint is the XOR of a 256-bit hash of each line and its line number. XOR is
    order-independent, so no file has to be sorted or shuffled into a single partition.
    """
    hash_words = [
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", LINE))
        for seed in range(_FINGERPRINT_WORDS)
    ]
    join_keys = ["total_lines", "fingerprint"]
    files = checkpoint(
        lines.groupBy("file_id")
        .agg(F.count("*"), F.array(*hash_words))
        .toDF("file_id", *join_keys)
    )
    first_files = files.groupBy(*join_keys).agg(F.min("file_id").alias("first_file_id"))
    is_duplicate = F.col("first_file_id") != F.col("file_id")
    return lookup_join(files, first_files, join_keys).select(
        "file_id", "total_lines", "first_file_id", is_duplicate.alias("is_duplicate")
    )
