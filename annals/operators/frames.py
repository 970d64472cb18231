"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_empty_df(spark: SparkSession, fields: Iterable[StructField]) -> DataFrame:
    """Create a DataFrame with the given fields that the optimizer recognises as empty."""
    return (
        spark.range(0)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of job metadata as a local relation, which needs no Python worker to scan."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that it is evaluated only once per row. Use it directly in ``withColumn`` or ``select``.

    Otherwise the optimizer would inline and re-evaluate it in every downstream filter, or fold it if constant.
    """
    return F.explode(F.array(expr))


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[str]:
    """Collect the distinct non-null dates in ascending order. The list stays small, with at most one entry per day."""
    dates_df = (
        df.select(date_col).dropna().distinct().select(F.col(date_col).cast("string"))
    )
    return sorted(row[0] for row in dates_df.collect())
