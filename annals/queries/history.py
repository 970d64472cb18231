"""Queries that read the member history and join it to payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annals.functions.dates import to_utc_date
from annals.functions.numbers import finite_or_null
from annals.functions.versions import END_DATE, OPEN_END_DATE, START_DATE, has_key
from annals.operators import (
    counts,
    dimensions,
    identity,
    integrity,
    periods,
    previews,
    timeline,
)
from annals.operators.feeds import get_latest_per_day, get_latest_per_key
from annals.operators.skew import find_hot_keys, preaggregate_hot_keys
from annals.operators.timeline import COVERAGE, VERSION
from annals.queries.lake import (
    MEMBER_EXTRACT,
    MEMBER_KEY,
    MEMBER_VALUES,
    PAYMENT_KEY,
    RUN_DATE,
    Workspace,
    read_latest_extract,
    read_table,
)


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open rows of the history table, scanning only the open partition."""
    return timeline.get_current_view(
        Workspace(spark, "current_view").stored_history(data_dir).read()
    )


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of all members as of 2023-10-02."""
    return timeline.as_of(_read_history(spark, data_dir), MEMBER_KEY, "2023-10-02")


def history_diff_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members added, removed or changed between 2023-07-03 and 2024-01-01."""
    return timeline.diff_between(
        _read_history(spark, data_dir), MEMBER_KEY, "2023-07-03", "2024-01-01"
    )


def history_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as a dimension with a surrogate key, version number and current-row flag."""
    return dimensions.assign_surrogate_keys(_read_history(spark, data_dir), MEMBER_KEY)


def history_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail with the date, old value and new value of each change."""
    return dimensions.get_column_changes(_read_history(spark, data_dir), MEMBER_KEY)


def history_to_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the history to dated inserts, updates and deletes that another system can replay."""
    return timeline.to_change_feed(_read_history(spark, data_dir), MEMBER_KEY)


def history_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active members and opened and closed versions per day from 2023-01-01 through 2024-02-29."""
    daily_counts = counts.daily_counts(
        _read_history(spark, data_dir), MEMBER_KEY, "2023-01-01", "2024-02-29"
    )
    return daily_counts.withColumnRenamed("keys_in_force", "members")


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SCD Type 2 integrity violations by member."""
    return integrity.audit_history(_read_history(spark, data_dir), MEMBER_KEY)


def history_merge_equal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent history versions with identical values."""
    return integrity.merge_equal_versions(_read_history(spark, data_dir), MEMBER_KEY)


def history_extract_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the open rows with the source's latest full extract and return the mismatched members."""
    extract = MEMBER_EXTRACT.changes(read_latest_extract(spark, data_dir))
    return previews.reconcile(_read_history(spark, data_dir), extract, MEMBER_KEY)


def durable_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign durable keys that link members deleted and recreated under new ids in the source."""
    return identity.assign_durable_keys(
        _read_history(spark, data_dir), "id", ["name", "address"]
    )


def payments_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment record to the member version effective on the payment date."""
    version = F.col(VERSION)
    return _payments_with_version(spark, data_dir).select(
        "seq",
        "member_id",
        "paid_at",
        version.isNotNull().alias("matched"),
        *[version[name].alias(name) for name in (*MEMBER_VALUES, START_DATE)],
    )


def payments_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment records that match no member version, with a reason for each."""
    reason = (
        F.when(F.isnull("member_id"), "null_member")
        .when(F.isnull("paid_at"), "null_time")
        .when(F.col(COVERAGE) == "unknown_key", "unknown_member")
        .otherwise(F.col(COVERAGE))
    )
    payments = _payments_with_version(spark, data_dir, values=())
    return payments.select(
        "seq", "member_id", "paid_at", reason.alias("reason")
    ).filter("reason != 'in_force'")


def payments_as_was_as_is_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the payer's region at payment time (as-was) and current region (as-is)."""
    history = _read_history(spark, data_dir)
    payments = (
        read_table(spark, data_dir, "payments")
        .dropna(subset=PAYMENT_KEY)
        .withColumnRenamed("member_id", "id")
    )
    legs = payments.select(
        *PAYMENT_KEY, "seq", "id", to_utc_date("paid_at").alias("day"), "amount"
    )

    def compute_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("id", "day").agg(
            F.sum("legs").alias("legs"), F.sum("amount").alias("amount")
        )

    latest_legs = get_latest_per_key(legs, PAYMENT_KEY, ["seq"]).select(
        "id", "day", F.lit(1).alias("legs"), finite_or_null("amount").alias("amount")
    )
    daily_totals = preaggregate_hot_keys(
        latest_legs, find_hot_keys(legs, MEMBER_KEY), compute_daily_totals
    )
    current_regions = timeline.as_of(history, MEMBER_KEY, RUN_DATE).select(
        "id", _extract_region(F.col("address")).alias("region_now")
    )
    return (
        timeline.point_in_time_join_aggregated(daily_totals, history, MEMBER_KEY, "day")
        .join(current_regions, "id", "left")
        .groupBy(
            _extract_region(F.col(VERSION)["address"]).alias("region_then"),
            "region_now",
        )
        .agg(F.sum("legs").alias("legs"), F.sum("amount").alias("amount_total"))
    )


def history_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join payment and member versions, starting a new period whenever either side has a new version."""
    payment_columns = ["seq", *PAYMENT_KEY, "member_id", "amount", "settled"]
    payments = read_table(spark, data_dir, "payments").filter(has_key(PAYMENT_KEY))
    dated_payments = payments.select(
        *payment_columns, F.col("load_date").cast("string").alias(START_DATE)
    )
    next_start_date = F.lead(START_DATE, 1, OPEN_END_DATE).over(
        Window.partitionBy(*PAYMENT_KEY).orderBy(START_DATE)
    )
    payment_versions = get_latest_per_day(
        dated_payments, PAYMENT_KEY, START_DATE, ["seq"]
    ).withColumn(END_DATE, next_start_date)
    members = _read_history(spark, data_dir).withColumnRenamed("id", "member_id")
    return periods.interval_join(
        payment_versions, members, ["member_id"], find_hot_keys(payments, ["member_id"])
    ).select(
        *payment_columns,
        F.isnotnull(VERSION).alias("matched"),
        *[F.col(VERSION)[name].alias(name) for name in MEMBER_VALUES],
        F.col(START_DATE).alias("valid_from"),
        F.col(END_DATE).alias("valid_to"),
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_history")


def _payments_with_version(
    spark: SparkSession, data_dir: str, values: tuple[str, ...] = MEMBER_VALUES
) -> DataFrame:
    history = _read_history(spark, data_dir).select(
        F.col("id").alias("member_id"), *values, START_DATE, END_DATE
    )
    payments = read_table(spark, data_dir, "payments")
    facts = payments.select(
        "seq", "member_id", "paid_at", to_utc_date("paid_at").alias("day")
    )
    return timeline.point_in_time_join(
        facts, history, ["member_id"], "day", drop_copies=True
    )


def _extract_region(address: Column) -> Column:
    return F.trim(F.substring_index(address, ",", -1))
