"""Table maintenance queries: repair, rollback, withdrawal, retention, erasure, snapshots, compaction and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.versions import END_DATE, START_DATE
from annals.operators.feeds import IS_DELETED, FeedLayout
from annals.operators.sketches import in_key_sample
from annals.plans import maintenance
from annals.plans.withdrawal import DeliveryLog
from annals.queries.lake import (
    MEMBER_FEED,
    MEMBER_KEY,
    PAYMENT_KEY,
    Workspace,
    read_table,
)
from annals.storage.publishing import TransactionalTable
from annals.storage.tables import Table


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the history table, leaving at most one version per member on any date."""
    workspace = Workspace(spark, "repair")
    history = workspace.stored_history(data_dir)
    maintenance.repair(
        history, Table(*workspace.place("quarantine"), [maintenance.AFTER_RUN])
    )
    return history.read()


def history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all runs after 2023-12-04 and return the history table."""
    history = Workspace(spark, "rollback").stored_history(data_dir)
    maintenance.roll_back(history, "2023-12-04")
    return history.read()


def history_withdraw_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily deliveries, withdraw the 2024-02-29 delivery, and return the downstream corrections."""
    history = Workspace(spark, "withdrawal").stored_history(data_dir)
    DeliveryLog(history).load(
        MEMBER_FEED.daily_changes(
            read_table(spark, data_dir, "member_feed"), "feed_date"
        )
    )
    return DeliveryLog(history).withdraw("2024-02-29")


def history_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive versions closed before 2023-07-03, and summarize the live and archive tables by end date."""
    workspace = Workspace(spark, "retention")
    live = workspace.stored_history(data_dir)
    archive = TransactionalTable(*workspace.place("archive"), [END_DATE])
    maintenance.archive_before(live, archive, "2023-07-03")
    return (
        live.read()
        .withColumn("store", F.lit("live"))
        .unionByName(archive.read().withColumn("store", F.lit("archive")))
        .groupBy("store", END_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("ids"),
            F.min(F.to_date(START_DATE)).cast("string").alias("first_start"),
        )
    )


def history_erase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the personal data of members whose latest feed record is a delete, and return the history table."""
    history = Workspace(spark, "erase").stored_history(data_dir)
    flag_layout = FeedLayout(MEMBER_KEY, (), MEMBER_FEED.arrival, MEMBER_FEED.flags)
    maintenance.erase_values(
        history,
        flag_layout.changes(read_table(spark, data_dir, "member_feed")).filter(
            IS_DELETED
        ),
    )
    return history.read()


def history_month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end snapshots of all members from January 2023 through February 2024."""
    snapshots = Table(*Workspace(spark, "snapshots").place("month_ends"), ["month_end"])
    history = read_table(spark, data_dir, "member_history")
    maintenance.write_month_end_snapshots(
        history, MEMBER_KEY, "2023-01-31", "2024-02-29", snapshots
    )
    return snapshots.read().select("month_end", *MEMBER_FEED.keys, *MEMBER_FEED.values)


def history_member_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all history and feed rows for a deterministic 10% sample of members, and count them per member."""
    workspace = Workspace(spark, "sample")

    def materialize_sample(table_name: str) -> DataFrame:
        sample = Table(*workspace.place(table_name))
        sample.overwrite(
            read_table(spark, data_dir, table_name).filter(
                in_key_sample(MEMBER_KEY, 0.1)
            )
        )
        return sample.read().select("id", F.lit(table_name).alias("source"))

    return (
        materialize_sample("member_history")
        .unionByName(materialize_sample("member_feed"))
        .groupBy("id")
        .agg(
            F.count_if(F.col("source") == "member_history").alias("history_rows"),
            F.count_if(F.col("source") == "member_feed").alias("feed_rows"),
        )
    )


def dated_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments partitioned by load date, then compact the table to the latest record per payment leg."""
    payments = read_table(spark, data_dir, "payments")
    table = TransactionalTable(
        *Workspace(spark, "compaction").place("payments"), ["load_date"]
    )
    table.append(payments)
    maintenance.compact(table, PAYMENT_KEY, "seq")
    return table.read().select(*payments.columns)
