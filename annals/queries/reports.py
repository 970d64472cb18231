"""Reporting queries over the lake tables: counts, approximate aggregates and a survival model."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.numbers import finite_or_null
from annals.operators import counts, sketches
from annals.operators.scoring import predict_probability
from annals.plans.lineage import LineageLog
from annals.plans.reports import (
    GroupCountConfig,
    append_group_count,
    record_counts_by_run,
    refresh_survivor_reports,
)
from annals.queries.lake import MEMBER_FEED, Workspace, read_table
from annals.storage.scratch import checkpoint
from annals.storage.tables import Table

_CENSUS_COUNT = """
tableName={table}
groupByColumn=sa2_maincode_2016
aggregateColumn=c11_p_add_dl_15_19
sideTableLocation={location}
"""


def group_count_side_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the census group count twice and return the side table. Runs append, so each row appears twice."""
    config = _build_census_count_config(Workspace(spark, "side_table"), data_dir)
    append_group_count(spark, "first census count", config)
    return append_group_count(spark, "second census count", config).read()


def survivor_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both survivor reports twice and return their union. Runs overwrite, so each row appears once."""
    workspace = Workspace(spark, "survivor_reports")
    workspace.register_input(data_dir, "passengers")
    workspace.create_database("reporting")
    refresh_survivor_reports(spark, workspace.database, "passengers")
    report_dfs = [
        table.read()
        .toDF("value", "survivors")
        .select(
            F.lit(report).alias("report"),
            F.col("value").cast("string").alias("group_value"),
            "survivors",
        )
        for report, table in refresh_survivor_reports(
            spark, workspace.database, "passengers"
        ).items()
    ]
    # Checkpoint the result because every execution overwrites the same two tables.
    return checkpoint(reduce(DataFrame.unionByName, report_dfs))


def run_lineage_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the census count and the survivor reports with lineage on, and return what was recorded: per run
    and written column, the rows written and each source column behind it."""
    workspace = Workspace(spark, "lineage")
    config = replace(_build_census_count_config(workspace, data_dir), lineage=True)
    append_group_count(spark, "census count", config)
    workspace.register_input(data_dir, "passengers")
    lineage = LineageLog(config.lineage_table(spark), "survivor reports")
    refresh_survivor_reports(
        spark, workspace.database, "passengers", workspace.database, lineage
    )
    unqualified_names = {
        name: F.substring_index(name, ".", -1)
        for name in ("target_table", "source_table")
    }
    return lineage.table.read().withColumns(unqualified_names)


def group_count_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of every census measure column per area."""
    blocks = read_table(spark, data_dir, "census_blocks")
    measure_columns = [
        name.lower() for name in blocks.columns if name.lower().startswith("c11_")
    ]
    return counts.compute_completeness(blocks, "sa2_maincode_2016", measure_columns)


def group_count_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current members with an address by age, in a report table partitioned by run date."""
    history = read_table(spark, data_dir, "member_history")
    feed = read_table(spark, data_dir, "member_feed")
    report = Table(
        *Workspace(spark, "counts_by_run").place("members_by_age"), ["run_date"]
    )
    record_counts_by_run(
        history, feed, MEMBER_FEED, "feed_date", "age", "address", report
    )
    return report.read().select("run_date", "age", "count_address")


def survival_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival counts and rates by sex, by class, by both and overall."""
    measures = {
        "passenger_rows": F.count("*"),
        "known": F.count_if(F.col("survived").isin(0, 1)),
        "survivors": F.count_if(F.col("survived") == 1),
    }
    summary = counts.count_cube(
        read_table(spark, data_dir, "passengers"), ["sex", "pclass"], measures
    )
    return summary.withColumn("survival_rate", F.try_divide("survivors", "known"))


def survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability. Labelled rows with an ID divisible by 5 form the test set."""
    split = (
        F.when(~F.coalesce(F.col("survived").isin(0, 1), F.lit(False)), "unlabelled")
        .when(F.col("passenger_id") % 5 == 0, "test")
        .otherwise("train")
    )
    passengers = (
        read_table(spark, data_dir, "passengers").distinct().withColumn("split", split)
    )
    label = F.when(F.col("split") == "train", F.col("survived"))
    return predict_probability(passengers, _survival_features(), label).select(
        "passenger_id", "split", "probability"
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers and payments per load, per month and overall from stored per-load sketches."""
    sketch_table = Table(*Workspace(spark, "distinct_keys").place("load_summaries"))
    keys = {"members": "member_id", "payment_ids": "payment_id"}
    sketch_table.append(
        sketches.build_distinct_sketches(
            read_table(spark, data_dir, "payments"), "load_date", keys
        )
    )
    return sketches.estimate_distinct(sketch_table.read(), "load_date")


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime percentiles of closed versions, grouped by the month they were closed."""
    return sketches.compute_lifetime_quantiles(
        read_table(spark, data_dir, "member_history"), [50, 90, 99]
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers with at least 1% of all payments, such as shared or default accounts."""
    return sketches.find_heavy_hitters(
        read_table(spark, data_dir, "payments"), "member_id", share=0.01
    )


def _build_census_count_config(workspace: Workspace, data_dir: str) -> GroupCountConfig:
    table = workspace.register_input(data_dir, "census_blocks")
    location = workspace.folder / "census_blocks_agg"
    return GroupCountConfig.from_properties(
        _CENSUS_COUNT.format(table=table, location=location)
    )


def _survival_features() -> dict[str, Column]:
    """Build model features. Sex is trimmed and lowercased; numbers are scaled to [-1, 1] to limit outlier impact."""

    def tanh_scale(value: Column, center: float, scale: float) -> Column:
        return F.rint(F.tanh((value - center) / scale) * 10) / 10

    sex = F.lower(F.trim("sex"))
    travel_class = F.col("pclass").cast("string")
    return {
        "sex": sex,
        "class": travel_class,
        "sex_and_class": F.concat_ws("/", sex, travel_class),
        "port": F.col("port"),
        "age": tanh_scale(finite_or_null("age"), 30, 40),
        "relatives": tanh_scale(F.col("relatives"), 0, 8),
        "fare": tanh_scale(F.log1p(finite_or_null("fare")), 3, 4),
    }
