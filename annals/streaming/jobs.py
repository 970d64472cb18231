"""Streaming load jobs that tolerate micro-batch retries.

Most return a writer to start directly or pass to :func:`run_available_now`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.functions.dates import DateLike
from annals.functions.versions import has_key, get_value_columns
from annals.operators.counts import group_count
from annals.operators.feeds import FeedLayout, get_latest_per_key
from annals.operators.frames import collect_distinct_dates
from annals.operators.lookups import SizedLookup
from annals.operators.timeline import get_current_rows
from annals.sources.delimited import (
    FILE_NAME,
    create_single_split_session,
    filter_record_lines,
    scan_lines,
)
from annals.sources.landing import LandingFolder
from annals.storage.history import HistoryTable
from annals.storage.locations import Location
from annals.storage.publishing import TransactionalTable
from annals.storage.scratch import checkpoint
from annals.storage.tables import Table
from annals.streaming.runner import (
    append_batches,
    check_stream_ownership,
    run_available_now,
    get_stream_id,
)


def ingest_landed_files(
    landing: LandingFolder,
    header: bool,
    target: Table,
    checkpoint_dir: Location,
    run_date: DateLike,
) -> None:
    """Run one scheduled ingestion that appends the lines of every landed file to ``target`` exactly once.

    The file source tracks files by path, so files are first moved to a unique directory to allow file names to
    be reused. Once ingested, they are moved out of the watched directory to keep file listings small.
    """

    def extract_records(batch_df: DataFrame) -> DataFrame:
        return filter_record_lines(batch_df, header).withColumn(
            FILE_NAME, F.substring_index(FILE_NAME, "/", -1)
        )

    session = create_single_split_session(target.spark) if header else target.spark
    writer = append_batches(
        scan_lines(session.readStream, landing.claimed.make_folder(), depth=2),
        target,
        extract_records,
    )
    landing.hand_over(run_date, lambda: run_available_now(writer, checkpoint_dir))


def maintain_history(
    feed_df: DataFrame, layout: FeedLayout, date_col: str, history: HistoryTable
) -> DataStreamWriter:
    """Apply a change feed to ``history`` as one run per date. Dates must arrive complete and in ascending order.

    Run dates come from the records, and the table records each committed batch, so reprocessing a batch
    is a no-op.
    """
    history.create_for(feed_df.select(*layout.keys, *layout.values).schema)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        history.replay(
            layout.daily_changes(batch_df, date_col),
            batch=f"stream-{get_stream_id(batch_df)}-{batch_id}",
        )

    return feed_df.writeStream.foreachBatch(apply_batch)


def load_by_day(
    stream_df: DataFrame, sequence_col: str, target: Table
) -> DataStreamWriter:
    """Append records to a table that is partitioned by their load date, dropping copies of earlier ones."""
    target.create_if_missing(stream_df.schema)
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: append_new_records(batch_df, sequence_col, target)
    )


def append_new_records(batch_df: DataFrame, sequence_col: str, target: Table) -> None:
    """Append the records whose ``sequence_col`` value is not yet in the table.

    Duplicates share a load date, so only one column of the partitions present in the batch is scanned. Unlike
    watermark-based deduplication, this accumulates no state and never drops late records.
    """
    (date_col,) = target.partition_by
    existing_df = target.read().filter(
        F.col(date_col).isin(collect_distinct_dates(batch_df, date_col))
    )
    target.append(
        batch_df.dropDuplicates([sequence_col]).join(
            existing_df, sequence_col, "left_anti"
        )
    )


def track_latest_state(
    feed_df: DataFrame,
    layout: FeedLayout,
    event_time_col: str,
    table: TransactionalTable,
) -> DataStreamWriter:
    """Track the latest record per key in streaming state, ordered by event time and then arrival sequence.

    Deletes are kept as tombstones, so an older record that arrives late cannot restore a deleted key. Each
    micro-batch upserts its updated keys into ``table``, which therefore holds one row per key.
    """
    is_delete = layout.is_delete()
    changes_df = feed_df.filter(has_key(layout.keys)).select(
        *layout.keys,
        layout.arrival,
        event_time_col,
        is_delete.alias("deleted"),
        *[F.when(~is_delete, F.col(name)).alias(name) for name in layout.values],
    )
    latest_df = get_latest_per_key(
        changes_df, layout.keys, [event_time_col, layout.arrival]
    )
    table.create_if_missing(latest_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        check_stream_ownership(table, batch_df)
        updates_df = checkpoint(batch_df)
        with table.writer() as writer:
            writer.replace(
                table.read()
                .join(updates_df, list(layout.keys), "left_anti")
                .unionByName(updates_df)
            )

    return latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def maintain_group_count(
    stream_df: DataFrame,
    group_cols: Sequence[str | Column],
    count_col: str,
    report: Table,
) -> DataStreamWriter:
    """Overwrite ``report`` with the running count per group after each micro-batch.

    There is no watermark, so late records are always counted. The state is as large as the report.
    """
    counts_df = group_count(stream_df, group_cols, count_col)
    report.create_if_missing(counts_df.schema)
    return counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: report.overwrite(batch_df)
    )


def enrich_with_current(
    stream_df: DataFrame, history_df: DataFrame, keys: Sequence[str], target: Table
) -> DataStreamWriter:
    """Enrich each record with its key's current values and a ``matched`` flag, and append it to ``target``.

    The lookup is computed once, at call time, and reused for all micro-batches. The join runs per batch rather
    than as a stream-static join, so that skewed keys are spread across tasks.
    """
    current_df = get_current_rows(history_df, keys).select(
        *keys, F.lit(True).alias("matched"), *get_value_columns(history_df, keys)
    )
    lookup = SizedLookup.of(current_df, keys)
    return append_batches(
        stream_df,
        target,
        lambda batch_df: lookup.join(batch_df).fillna({"matched": False}),
    )
