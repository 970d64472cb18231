"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "ÀB c\x0bD\x1ce\xa0f",
    "\x00\x00",
    "日本語 😀 é",
    "12 34",
    "a b",
    "A  B",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id tag key row hash size count fingerprint component_id score lang_pred spans sanitised removed kept ids "
    "n_tokens decoded copies rate target level lines shard piece group digest root node block self keeper measures"
).split()


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame. By default, ``doc_id`` counts from 0 and ``lang`` and ``source`` are null."""
    nulls = [None] * len(texts)
    rows = zip(
        columns.get("doc_id", range(len(texts))),
        texts,
        columns.get("lang", nulls),
        columns.get("source", nulls),
        [None if text is None else len(text) for text in texts],
        strict=True,
    )
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def read_rows(data_dir, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_text(
    rng: random.Random, length: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(length)
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
