"""Queries that apply, preview and validate change feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.dates import to_utc_date
from annals.functions.versions import END_DATE, START_DATE
from annals.operators import event_time, previews, quality, scd2, timeline
from annals.operators.feeds import FeedLayout, diff_extracts
from annals.operators.frames import collect_distinct_dates
from annals.plans import maintenance, screening
from annals.queries.lake import (
    MEMBER_EXTRACT,
    MEMBER_FEED,
    MEMBER_KEY,
    MEMBER_VALUES,
    PAYMENT_KEY,
    RUN_DATE,
    Workspace,
    read_table,
)
from annals.storage.history import CurrentTable
from annals.storage.tables import Table


def scd2_flagged_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire flagged change feed to the member history in a single run."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return scd2.apply_changes(history, MEMBER_FEED.changes(feed), MEMBER_KEY, RUN_DATE)


def scd2_tracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed with age overwritten in place (SCD Type 1), so age changes alone create no new versions."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return scd2.apply_changes(
        history, MEMBER_FEED.changes(feed), MEMBER_KEY, RUN_DATE, overwritten=["age"]
    )


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the versions the run closes or opens, for consumers that maintain a replica."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return scd2.compute_change_set(
        history, MEMBER_FEED.changes(feed), MEMBER_KEY, RUN_DATE
    )


def scd2_classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the run's action for each member and the columns that trigger an update."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return previews.classify_changes(history, MEMBER_FEED.changes(feed), MEMBER_KEY)


def scd2_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history as if each delivery had been applied on its feed date."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return scd2.replay_changes(
        history, MEMBER_FEED.daily_changes(feed, "feed_date"), MEMBER_KEY
    )


def scd2_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged members for each daily run."""
    history, feed = _read_history_and_feed(spark, data_dir)
    changes = MEMBER_FEED.daily_changes(feed, "feed_date")
    return previews.build_run_report(
        history, changes, MEMBER_KEY, collect_distinct_dates(feed, "feed_date")
    )


def scd2_upsert_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extract into the history. Extracts have no change flags, so nothing is deleted."""
    changes = MEMBER_EXTRACT.daily_changes(
        read_table(spark, data_dir, "member_extracts"), "extract_date"
    )
    return scd2.replay_changes(
        read_table(spark, data_dir, "member_history"), changes, MEMBER_KEY
    )


def scd2_from_full_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each extract as a full snapshot, closing the versions of members missing from it."""
    history = read_table(spark, data_dir, "member_history")
    extracts = read_table(spark, data_dir, "member_extracts")
    return scd2.replay_extracts(history, extracts, MEMBER_EXTRACT, "extract_date")


def extract_diff_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a flagged change feed by comparing consecutive full extracts."""
    extracts = read_table(spark, data_dir, "member_extracts")
    return diff_extracts(
        extracts,
        MEMBER_EXTRACT,
        "extract_date",
        collect_distinct_dates(extracts, "extract_date"),
    )


def scd2_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extracts with a new ``tier`` column into a history table. Old partitions are not rewritten."""
    history = Workspace(spark, "added_column").stored_history(data_dir)
    layout = replace(MEMBER_EXTRACT, values=(*MEMBER_VALUES, "tier"))
    history.replay(
        layout.daily_changes(
            read_table(spark, data_dir, "member_extracts"), "extract_date"
        )
    )
    return history.read().select(*layout.keys, *layout.values, START_DATE, END_DATE)


def scd2_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of restated payments, keyed by payment and leg, with one run per load date."""
    payments = read_table(spark, data_dir, "payments")
    value_columns = [
        name
        for name in payments.columns
        if name not in ("seq", "load_date", *PAYMENT_KEY)
    ]
    changes = FeedLayout(PAYMENT_KEY, value_columns, arrival="seq").daily_changes(
        payments, "load_date"
    )
    return scd2.build_history(changes, PAYMENT_KEY, value_columns)


def scd2_event_time_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from the feed by event time, so late-arriving records are ordered correctly."""
    return event_time.rebuild_by_event_time(
        read_table(spark, data_dir, "member_feed"), MEMBER_FEED, "changed_at"
    )


def scd2_backdated_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each change into the history at its effective date, splitting versions where needed."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return event_time.apply_backdated(history, feed, MEMBER_FEED, "changed_at")


def scd2_bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history with valid time and transaction time, so earlier reports can be reproduced."""
    feed = read_table(spark, data_dir, "member_feed")
    return event_time.build_bitemporal_history(
        feed, MEMBER_FEED, "changed_at", "feed_date"
    )


def scd2_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a placeholder version for each payer missing from the history, and return the placeholders."""
    history = Workspace(spark, "inferred_members").stored_history(data_dir)
    payments = read_table(spark, data_dir, "payments").withColumnRenamed(
        "member_id", "id"
    )
    return maintenance.add_placeholders(
        history, payments, F.coalesce(to_utc_date("paid_at"), "load_date")
    )


def current_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's changes into a current-state member table and return its rows."""
    history, feed = _read_history_and_feed(spark, data_dir)
    members = CurrentTable(
        *Workspace(spark, "current_table").place("members"), MEMBER_KEY, "last_seq"
    )
    current = timeline.get_current_rows(history, MEMBER_KEY)
    members.append(
        current.select(
            *MEMBER_KEY, *MEMBER_VALUES, F.lit(None).cast("long").alias("last_seq")
        )
    )
    for feed_date in collect_distinct_dates(feed, "feed_date"):
        members.merge(MEMBER_FEED.changes(feed.filter(F.col("feed_date") == feed_date)))
    return members.read()


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that could corrupt a history, by delivery and issue type."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return quality.audit_feed(feed, history, MEMBER_FEED, "feed_date")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that are safe to apply in any order, and quarantine and return the rest."""
    workspace = Workspace(spark, "feed_rejects")
    accepted_table = Table(*workspace.place("accepted"))
    quarantine_table = Table(*workspace.place("quarantine"))
    feed = read_table(spark, data_dir, "member_feed")
    screening.quarantine_conflicts(
        feed, MEMBER_FEED, "feed_date", accepted_table, quarantine_table
    )
    return quarantine_table.read().drop("changed_at")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per delivery to help detect feed anomalies."""
    feed = read_table(spark, data_dir, "member_feed")
    return quality.profile_columns(
        feed, "feed_date", [*MEMBER_KEY, *MEMBER_VALUES, "flag"]
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment arrival delays and the number of earlier dates affected by each load."""
    return quality.count_late_arrivals(
        read_table(spark, data_dir, "payments"), "seq", "load_date", "paid_at"
    )


def _read_history_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "member_history"), read_table(
        spark, data_dir, "member_feed"
    )
