"""Parse delimited text in a ``line`` column into typed records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from annals.functions.text import is_blank, parse_field, split_fields
from annals.functions.versions import has_key
from annals.operators.conflicts import IS_CONFLICTING, find_conflicts
from annals.operators.frames import evaluate_once
from annals.storage.scratch import checkpoint

LINE = "line"
RECORD = "record"
REASON = "reason"
BAD_COLUMNS = "bad_columns"

_FIELDS = "cells__"
_UNPARSEABLE = "unreadable__"


class LineParser:
    """Parses lines by mapping fields to a schema by position. An instance can be reused across batches."""

    def __init__(self, schema: StructType, separator: str):
        raw_values = {
            name: F.get(_FIELDS, index) for index, name in enumerate(schema.names)
        }
        unparseable_fields = [
            F.when(
                F.isnull(F.col(RECORD)[field.name]) & (raw_values[field.name] != ""),
                field.name,
            )
            for field in schema
            if field.dataType != StringType()
        ]
        field_count_diff = F.size(_FIELDS) - len(schema)
        self._cells = split_fields(F.col(LINE), separator)
        self._record = F.struct(
            *[
                parse_field(raw_values[field.name], field.dataType).alias(field.name)
                for field in schema
            ]
        )
        self._unreadable = F.concat_ws(",", *unparseable_fields)
        self._bad_columns = F.when(
            (field_count_diff == 0) & (F.col(_UNPARSEABLE) != ""), F.col(_UNPARSEABLE)
        )
        self._reason = (
            F.when(field_count_diff < 0, "too_few_fields")
            .when(field_count_diff > 0, "too_many_fields")
            .when(F.col(_UNPARSEABLE) != "", "unreadable_cell")
        )

    def parse(self, lines: DataFrame, keep_blank: bool = False) -> DataFrame:
        """Parse lines, adding ``record``, ``reason`` and ``bad_columns``. Drop blank lines unless ``keep_blank`` is set.

        ``record`` holds the typed fields. Missing and unparseable fields are null, and extra fields are dropped.
        ``reason`` is null for a well-formed line, otherwise ``too_few_fields``, ``too_many_fields`` or
        ``unreadable_cell``. For ``unreadable_cell``, ``bad_columns`` lists the columns that failed to parse.
        """
        return (
            (lines if keep_blank else lines.filter(~is_blank(LINE)))
            .withColumn(_FIELDS, evaluate_once(self._cells))
            .withColumn(RECORD, evaluate_once(self._record))
            .withColumn(_UNPARSEABLE, evaluate_once(self._unreadable))
            .select(
                *lines.columns,
                RECORD,
                self._reason.alias(REASON),
                self._bad_columns.alias(BAD_COLUMNS),
            )
        )


@dataclass(frozen=True)
class ValidatedLines:
    """The accepted typed records (one per key), their broadcast size, the rejected lines and the total line count."""

    accepted: DataFrame
    accepted_bytes: int
    rejected: DataFrame
    line_count: int


def validate_records(parsed_df: DataFrame, keys: Sequence[str]) -> ValidatedLines:
    """Split parsed lines into records that can be applied to a history table and rejected lines.

    Line order in files is not reliable, so identical records are deduplicated, and all records of a key are
    rejected as ``conflicting_key`` if any two differ. Malformed lines and null keys (``null_key``) are also
    rejected. The input is read and parsed only once for both outputs.
    """
    # Malformed lines get a null key so that they cannot conflict with other lines.
    key_exprs = {
        f"key_{index}__": F.when(F.isnull(REASON), F.col(RECORD)[key])
        for index, key in enumerate(keys)
    }
    key_cols = list(key_exprs)
    conflicts = find_conflicts(
        checkpoint(parsed_df).withColumns(key_exprs), key_cols, [RECORD]
    )
    reason = F.coalesce(
        REASON,
        F.when(~has_key(key_cols), "null_key").when(
            F.col(IS_CONFLICTING), "conflicting_key"
        ),
    )
    return ValidatedLines(
        accepted=conflicts.agreed.select(f"{RECORD}.*"),
        accepted_bytes=conflicts.agreed_bytes,
        rejected=conflicts.marked.withColumn(REASON, reason)
        .dropna(subset=REASON)
        .drop(*key_cols, RECORD, IS_CONFLICTING),
        line_count=conflicts.row_count,
    )
