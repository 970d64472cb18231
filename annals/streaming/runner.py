"""Run streaming queries on a schedule and write their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from annals.operators.frames import create_empty_df
from annals.session import default_setting
from annals.storage.definitions import TableMismatch, bookkeeping
from annals.storage.locations import Location
from annals.storage.tables import Table

BATCH = "batch__"

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: Location) -> None:
    """Start or resume a streaming query from ``checkpoint_dir``, process all available data, and stop.

    State is kept off-heap in RocksDB unless the session configures another state store. To run
    continuously instead, give the same writer a ``checkpointLocation`` and ``start`` it.
    """
    with default_setting(
        checkpoint_dir.spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE
    ):
        query = (
            writer.option("checkpointLocation", str(checkpoint_dir))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_batches(
    stream_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Write each batch, transformed, to its own partition of a table that is partitioned by ``batch__``.

    Spark delivers a batch again after a failure. It then replaces its first attempt.
    """
    empty_output_df = transform(create_empty_df(table.spark, stream_df.schema))
    table.create_if_missing(
        empty_output_df.withColumn(BATCH, F.lit(0).cast("long")).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        check_stream_ownership(table, batch_df)
        table.insert(
            transform(batch_df).withColumn(BATCH, F.lit(batch_id)), overwrite=True
        )

    return stream_df.writeStream.foreachBatch(write_batch)


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the micro-batch's streaming query ID, which is stable across restarts from the same checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def check_stream_ownership(table: Table, batch_df: DataFrame) -> None:
    """Record this query as the table's owner, or raise if another query already owns it.

    A query started from a new checkpoint would otherwise overwrite the existing rows.
    """
    if table.location is None:
        raise ValueError(
            f"table {table.name} needs a location to be written by a stream"
        )
    owner_file = bookkeeping(table.location) / "stream"
    if not owner_file.exists():
        owner_file.write_new(get_stream_id(batch_df))
    elif owner_file.read_text() != get_stream_id(batch_df):
        raise TableMismatch(
            f"table {table.name} belongs to stream {owner_file.read_text()}; resume from its progress"
        )
