"""Schema inference for feeds without a schema. Input has one row per line: 1-based ``line_no`` and ``line``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.text import is_blank, parse_field, split_fields
from annals.operators.frames import evaluate_once
from annals.operators.lines import LINE
from annals.sources.schemas import COLUMN_TYPES
from annals.storage.scratch import checkpoint

# Tried in this order. Only wide numeric types are inferred, since later files may contain larger values.
CANDIDATE_TYPES = ("boolean", "long", "double", "date", "timestamp")


def infer_fields(
    lines: DataFrame, separator: str, header: bool, min_percent: int = 95
) -> DataFrame:
    """Infer field names and types, returning one row per field ``position``.

    Only lines with the most common field count are used; ties go to the largest count. ``field_type`` is the
    first candidate type that parses at least ``min_percent`` of the non-empty values (``filled``), falling back
    to ``string``. ``unreadable`` counts the values that fail to parse. ``field_name`` comes from the most common
    header, with ties going to the one that sorts first. A missing name defaults to ``c<position>``.
    """
    records = lines.filter(~is_blank(LINE) & (F.col("line_no") > int(header)))
    split_df = records.select(
        evaluate_once(split_fields(F.col(LINE), separator)).alias("cells")
    )
    dtypes = [*CANDIDATE_TYPES, "string"]
    parseable_counts = [
        F.count(parse_field(F.col("cell"), COLUMN_TYPES[dtype])).alias(dtype)
        for dtype in dtypes
    ]
    field_stats = checkpoint(
        split_df.select(
            F.size("cells").alias("width"), F.posexplode("cells").alias("index", "cell")
        )
        .groupBy("width", "index")
        .agg(F.count("*").alias("lines"), *parseable_counts)
    )
    field_count = field_stats.agg(F.max(F.struct("lines", "width"))["width"]).first()[0]
    names = split_fields(
        F.lit(_most_common_header(lines) if header else None).cast("string"), separator
    )

    non_empty_count = F.col("string")
    position = F.col("index") + 1
    type_matches = [
        F.when(
            (F.col(dtype) > 0) & (F.col(dtype) * 100 >= non_empty_count * min_percent),
            F.lit(dtype),
        )
        for dtype in CANDIDATE_TYPES
    ]
    field_type = F.coalesce(*type_matches, F.lit("string"))
    unparseable_counts = [
        F.when(field_type == dtype, non_empty_count - F.col(dtype)) for dtype in dtypes
    ]
    return field_stats.filter(F.col("width") == field_count).select(
        position.alias("position"),
        F.coalesce(
            F.nullif(F.get(names, "index"), F.lit("")), F.concat(F.lit("c"), position)
        ).alias("field_name"),
        field_type.alias("field_type"),
        non_empty_count.alias("filled"),
        F.coalesce(*unparseable_counts).alias("unreadable"),
    )


def format_schema_spec(fields: DataFrame) -> str:
    """Format inferred fields as ``name:type,...``, with names sanitized and made unique so that a load accepts them."""
    types: dict[str, str] = {}
    for field in fields.orderBy("position").collect():
        name = (
            re.sub(r"\W+", "_", field.field_name.lower()).strip("_")
            or f"c{field.position}"
        )
        while name in types:
            name += f"_{field.position}"
        types[name] = field.field_type
    return ",".join(f"{name}:{dtype}" for name, dtype in types.items())


def _most_common_header(lines: DataFrame) -> str | None:
    headers = lines.filter("line_no = 1").groupBy(LINE).count()
    return headers.agg(F.min(F.struct(-F.col("count"), LINE))[LINE]).first()[0]
