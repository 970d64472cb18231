"""Streaming queries. Each job is stopped after every micro-batch and restarted from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import to_utc_date
from annals.queries.lake import (
    MEMBER_FEED,
    MEMBER_HEADER,
    MEMBER_VALUES,
    RUN_DATE,
    Workspace,
    read_table,
)
from annals.sources.delimited import FILE_NAME
from annals.sources.landing import LandingFolder
from annals.sources.line_archive import restore_files
from annals.storage.publishing import TransactionalTable
from annals.storage.tables import Table
from annals.streaming import jobs
from annals.streaming.replay import (
    assign_batches_by_day,
    assign_batches_out_of_order,
    replay,
)
from annals.streaming.runner import BATCH

_BATCHES = 3


def stream_file_pickup_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all member files and return each line with the run that loaded it. The final run has no new files."""
    workspace = Workspace(spark, "file_pickup")
    lines = read_table(spark, data_dir, "member_lines")
    landing = LandingFolder(workspace.landing)
    checkpoint_dir = workspace.folder / "progress"
    target = Table(*workspace.place("member_lines"), [BATCH])
    for delivery in restore_files(
        lines,
        workspace.folder / "sent",
        F.col("drop_date"),
        F.col("file_id"),
        MEMBER_HEADER,
    ):
        delivery.deliver_to(landing.folder)
        jobs.ingest_landed_files(landing, True, target, checkpoint_dir, delivery.label)
    jobs.ingest_landed_files(landing, True, target, checkpoint_dir, RUN_DATE)
    return target.read().select(
        F.col(FILE_NAME).cast("long").alias("file_id"),
        (F.col(BATCH) + 1).cast("int").alias("pickup_run"),
        "line",
    )


def stream_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the SCD2 history table, several days per micro-batch, and return the table."""
    workspace = Workspace(spark, "stream_history")
    feed = read_table(spark, data_dir, "member_feed")
    history = workspace.stored_history(data_dir)
    replay(
        feed,
        assign_batches_by_day(feed, "feed_date", _BATCHES),
        lambda stream: jobs.maintain_history(stream, MEMBER_FEED, "feed_date", history),
        workspace.folder,
    )
    return history.read()


def stream_dated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments into a table partitioned by load date, deduplicating redelivered records."""
    workspace = Workspace(spark, "stream_dated")
    payments = read_table(spark, data_dir, "payments")
    target = Table(*workspace.place("payments"), ["load_date"])
    replay(
        payments,
        assign_batches_by_day(payments, "load_date", _BATCHES),
        lambda stream: jobs.load_by_day(stream, "seq", target),
        workspace.folder,
    )
    return target.read().select(*payments.columns)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed out of order and return the latest state of each member."""
    workspace = Workspace(spark, "stream_state")
    state_table = TransactionalTable(*workspace.place("member_states"))
    replay(
        read_table(spark, data_dir, "member_feed"),
        assign_batches_out_of_order("seq", _BATCHES),
        lambda stream: jobs.track_latest_state(
            stream, MEMBER_FEED, "changed_at", state_table
        ),
        workspace.folder,
    )
    return state_table.read()


def stream_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments out of order and count those with a non-null payer per day and channel."""
    workspace = Workspace(spark, "stream_count")
    report = Table(*workspace.place("payments_by_day"))
    keys = [to_utc_date("paid_at").alias("paid_day"), "channel"]
    replay(
        read_table(spark, data_dir, "payments").select(
            "seq", "member_id", "paid_at", "channel"
        ),
        assign_batches_out_of_order("seq", _BATCHES),
        lambda stream: jobs.maintain_group_count(stream, keys, "member_id", report),
        workspace.folder,
    )
    return report.read()


def stream_payment_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed payment with its payer's current attributes."""
    workspace = Workspace(spark, "stream_enrichment")
    history = read_table(spark, data_dir, "member_history").withColumnRenamed(
        "id", "member_id"
    )
    payments = read_table(spark, data_dir, "payments").select(
        "seq", "payment_id", "member_id"
    )
    target = Table(*workspace.place("enriched_payments"), [BATCH])
    replay(
        payments,
        assign_batches_out_of_order("seq", _BATCHES),
        lambda stream: jobs.enrich_with_current(stream, history, ["member_id"], target),
        workspace.folder,
    )
    return target.read().select(*payments.columns, "matched", *MEMBER_VALUES)
