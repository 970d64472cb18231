"""DataFrame helpers for adding columns to documents of any schema and splitting skewed groups into tiles."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from annals.llm.arrays import iter_slices
from annals.operators.lookups import SizedLookup

DOCUMENT_KEY = ("id", "tag")


def document_key() -> list[Column]:
    """Return a composite key of two non-null longs that identifies a text even if ``doc_id`` is duplicated or null."""
    content_hash = F.xxhash64(F.isnull("doc_id"), text_or_empty())
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        content_hash.alias("tag"),
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A lambda would re-evaluate it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def batched_arrow_udf(func: Callable[..., Sequence], ddl: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct with schema ``ddl``.

    ``func`` receives Arrow arrays in batches of about 1 MB, measured by its first argument, and must return one
    array per struct field.
    """
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                results = func(*(column[row_slice] for column in columns))
                arrays = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark would inline the UDF into downstream filters and evaluate it twice.
    return F.arrow_udf(process_batches, schema).asNondeterministic()


def join_columns(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which has one row per key, replacing columns of the same names.

    ``join_keys`` maps each key column to an expression over ``df``. If ``lookup_df`` is small, ``df`` is not shuffled.
    """
    key_aliases = {key: temp_column_name() for key in join_keys}
    payload_col = temp_column_name()
    entries_df = lookup_df.select(
        *[F.col(key).alias(name) for key, name in key_aliases.items()],
        F.struct(*[name for name in lookup_df.columns if name not in join_keys]).alias(
            payload_col
        ),
    )
    keyed_df = df.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    joined_df = SizedLookup.of(entries_df, list(key_aliases.values())).join(keyed_df)
    return with_struct_fields(joined_df, F.col(payload_col)).drop(
        payload_col, *key_aliases.values()
    )


def join_on_document_key(docs_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Call :func:`join_columns` with :func:`document_key` as the join key."""
    return join_columns(
        docs_df, lookup_df, dict(zip(DOCUMENT_KEY, document_key(), strict=True))
    )


def split_groups(
    df: DataFrame, group_cols: Sequence[str], id_col: str, rows_per_piece: int
) -> DataFrame:
    """Hash-partition each group into pieces of up to roughly ``rows_per_piece`` rows.

    Adds the group's number of ``pieces`` and each row's ``piece`` index. ``id_col`` identifies rows within a group.
    """
    piece_counts_df = df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / rows_per_piece).cast("int").alias("pieces")
    )
    joined_df = (
        SizedLookup.of(piece_counts_df.where("pieces > 1"), group_cols)
        .join(df)
        .fillna(1, "pieces")
    )
    return joined_df.withColumn(
        "piece", F.pmod(F.xxhash64(id_col), "pieces").cast("int")
    )


def replicate_to_tiles(pieces_df: DataFrame) -> DataFrame:
    """Replicate each row to every tile (``low``, ``high``) of its piece, so any two pieces share exactly one tile."""
    replicated_df = pieces_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    tile_cols = {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
    return replicated_df.withColumns(tile_cols).drop("pieces", "other")


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
