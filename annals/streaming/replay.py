"""Replay a stored table through a streaming job, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.functions.dates import date_array
from annals.operators.frames import collect_distinct_dates
from annals.storage.locations import Location
from annals.streaming.runner import BATCH, run_available_now


def replay(
    df: DataFrame,
    batch: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    work_dir: Location,
) -> None:
    """Replay ``df`` through ``job`` in ascending ``batch`` order. For each batch, the query resumes from its
    checkpoint, processes the new files and stops."""
    staging_dir = work_dir / "waiting"
    source_dir = (work_dir / "arrived").make_folder()
    df.withColumn(BATCH, batch).write.partitionBy(BATCH).parquet(str(staging_dir))
    writer = job(
        df.sparkSession.readStream.schema(df.schema).parquet(
            str(source_dir), recursiveFileLookup=True
        )
    )
    batch_dirs = staging_dir.partition_folders()
    for batch_id in sorted(batch_dirs, key=int):
        batch_dirs[batch_id].move_to(source_dir / batch_id)
        run_available_now(writer, work_dir / "progress")


def assign_batches_by_day(df: DataFrame, date_col: str, num_batches: int) -> Column:
    """Assign batch IDs in ascending date order, keeping all rows for a date in the same batch."""
    dates = collect_distinct_dates(df, date_col)
    return F.floor(
        (F.array_position(date_array(dates), F.col(date_col)) - 1)
        * num_batches
        / max(len(dates), 1)
    )


def assign_batches_out_of_order(sequence_col: str, num_batches: int) -> Column:
    """Assign batch IDs by hashing ``sequence_col``, regardless of event time."""
    return F.pmod(F.xxhash64(sequence_col), num_batches)
