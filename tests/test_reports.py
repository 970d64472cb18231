"""Tests for report jobs, column lineage and exports."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from annals.operators.frames import create_local_df
from annals.plans.lineage import get_source_columns
from annals.plans.reports import (
    GroupCountConfig,
    append_group_count,
    export_distinct_sorted,
    record_counts_by_run,
    refresh_survivor_reports,
)
from annals.queries.lake import MEMBER_FEED, read_table
from annals.queries.reports import run_lineage_capture
from annals.queries.reports_sql import GROUP_COUNT_AFTER_EACH_RUN
from annals.sources.dated_folders import append_to_dated_folders, read_dated_folders
from annals.storage.exports import write_delimited
from annals.storage.formats import delimited_text
from annals.storage.tables import Table
from tests.support import (
    OPEN,
    assert_matches_sql,
    list_data_files,
    day,
    make_history_df,
    write_text_files,
    local_path,
    collect_rows,
)


def read_sorted_part_files(folder) -> list[str]:
    return [file.read_text() for file in sorted(local_path(folder).glob("part-*"))]


def test_group_count_config_parses_properties():
    text = '# tableName=other\r\ntableName = raw.2016a\r\ngroupByColumn: "Area"\naggregateColumn=N\nenable.lineage=True'
    assert GroupCountConfig.from_properties(text) == GroupCountConfig(
        "raw.2016a", "Area", "N", lineage=True
    )
    with pytest.raises(ValueError, match="groupByColumn"):
        GroupCountConfig.from_properties("tableName=a")


def test_side_table_defaults_to_csv_without_lineage(spark, workspace):
    source = Table(*workspace.place("2016_blocks"))
    source.append(
        create_local_df(
            spark, [(1, 5), (1, None), (None, None)], "area int, persons int"
        )
    )
    config = GroupCountConfig(
        source.name,
        "AREA",
        "Persons",
        side_table_location=str(workspace.folder / "side"),
    )
    side_table = append_group_count(spark, "run", config)
    assert side_table.name == f"{source.name}_agg"
    assert side_table.read().dtypes == [("area", "string"), ("count_persons", "string")]
    assert collect_rows(side_table.read()) == Counter([("1", "1"), (None, "0")])
    assert "1,1\n" in "".join(read_sorted_part_files(side_table.location))
    assert not config.lineage_table(spark).exists()


@pytest.mark.parametrize(
    "areas", [["\ufeffarea"], ["\ufeff"], ["__null__", "null", "\\N", "", None]]
)
def test_side_table_round_trips_bom_and_null_like_group_values(spark, workspace, areas):
    source = Table(*workspace.place("blocks"))
    source.append(
        create_local_df(
            spark, [(area, 1) for area in areas], "area string, persons int"
        )
    )
    side_table = append_group_count(
        spark, "run", GroupCountConfig(source.name, "area", "persons")
    )
    assert collect_rows(side_table.read()) == Counter((area, "1") for area in areas)


def test_record_counts_by_run_is_idempotent(spark, workspace, awkward_lake):
    history_df, feed_df = (
        read_table(spark, awkward_lake, name)
        for name in ("member_history", "member_feed")
    )
    report = Table(*workspace.place("by_age"), ["run_date"])
    for batch_df in (feed_df.filter("feed_date < '2024-03-01'"), feed_df):
        record_counts_by_run(
            history_df, batch_df, MEMBER_FEED, "feed_date", "age", "address", report
        )
    counts_df = report.read().select("run_date", "age", "count_address")
    assert_matches_sql(counts_df, GROUP_COUNT_AFTER_EACH_RUN, awkward_lake)


def test_existing_report_tables_are_overwritten_by_position(spark, workspace):
    passengers_df = create_local_df(
        spark,
        [(1, "f", 1), (1, None, 1), (0, "m", 3)],
        "survived int, sex string, pclass int",
    )
    Table(*workspace.place("passengers")).append(passengers_df)
    Table(*workspace.place("survival_by_gender")).append(
        create_local_df(spark, [("old", 9)], "gender string, n int")
    )
    tables = refresh_survivor_reports(
        spark, workspace.database, "passengers", workspace.database
    )
    assert collect_rows(
        tables["survival_by_gender"].read().select("gender", "n")
    ) == Counter([("f", 1), (None, 0)])
    assert collect_rows(tables["survival_by_pclass"].read()) == {(1, 2): 1}


def test_lineage_records_source_columns_for_each_report(spark, awkward_lake):
    area_count = len(
        {
            row.sa2_maincode_2016
            for row in read_table(spark, awkward_lake, "census_blocks").collect()
        }
    )
    survivors = [
        row
        for row in read_table(spark, awkward_lake, "passengers").collect()
        if row.survived == 1
    ]
    census_run = ("census count", "census_blocks_agg", "append", area_count)
    area_col = "sa2_maincode_2016"
    agg_col = "c11_p_add_dl_15_19"
    expected = [
        (*census_run, target_col, "census_blocks", source_col)
        for target_col, source_col in [
            (area_col, area_col),
            (f"count_{agg_col}", area_col),
            (f"count_{agg_col}", agg_col),
        ]
    ]
    for table, group_col in [
        ("survival_by_gender", "sex"),
        ("survival_by_pclass", "pclass"),
    ]:
        survivor_run = (
            "survivor reports",
            table,
            "overwrite",
            len({row[group_col] for row in survivors}),
        )
        for target_col in (group_col, "survivors"):
            expected += [
                (*survivor_run, target_col, "passengers", source_col)
                for source_col in (group_col, "survived")
            ]
    assert collect_rows(run_lineage_capture(spark, awkward_lake)) == Counter(expected)


def test_lineage_handles_joins_and_wide_tables(spark, workspace):
    columns = [f"c{n}" for n in range(60)]
    wide_table = Table(*workspace.place("wide"))
    codes_table = Table(*workspace.place("codes"))
    wide_table.append(
        spark.range(1).select(
            *[F.col("id").alias(name) for name in [*columns, "unused"]]
        )
    )
    codes_table.append(spark.range(1).toDF("c0"))
    result_df = (
        wide_table.read().join(codes_table.read(), "c0").select(F.greatest(*columns))
    )
    assert set(get_source_columns(result_df)) == {
        (codes_table.name, "c0"),
        *[(wide_table.name, name) for name in columns],
    }


def test_sorted_export_overwrites_output_with_globally_sorted_part_files(
    workspace, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [f"word,{i}" for i in range(200)]
    output_dir = workspace.folder / "out"
    write_text_files(
        workspace.landing, {name: "\n".join(["word,id", *lines]) for name in "ab"}
    )
    write_text_files(
        workspace.folder, {"out/part-stale": "stale", "out-sibling/kept": "kept"}
    )
    export_distinct_sorted(workspace.landing, output_dir)
    file_contents = read_sorted_part_files(output_dir)
    assert len(file_contents) > 1 and "".join(file_contents).splitlines() == sorted(
        lines
    )
    assert (workspace.folder / "out-sibling" / "kept").exists()


def test_sorted_export_rejects_overlapping_source_and_output(workspace):
    with pytest.raises(ValueError, match="must not overlap"):
        export_distinct_sorted(workspace.landing, workspace.folder)


def test_delimited_export_writes_24_hour_utc_timestamps_and_header_per_file(
    spark, workspace, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps_df = spark.range(2, numPartitions=2).selectExpr(
        "id", "timestamp'2024-03-05 13:05:00.5Z' AS at"
    )
    write_delimited(timestamps_df, workspace.folder / "out", "|", header=True)
    expected = [f"id|at\n{i}|2024-03-05 13:05:00.500000\n" for i in range(2)]
    assert read_sorted_part_files(workspace.folder / "out") == expected


def test_history_reexport_overwrites_and_adds_partitions(spark, workspace):
    export_table = Table(
        *workspace.place("export"), ["end_date__"], delimited_text("|")
    )
    export_table.overwrite(make_history_df(spark, (1, "Oslo", "2020-01-10", OPEN)))
    versions = [
        (1, "Oslo", "2020-01-10", "2021-01-01"),
        (1, "Rome", "2021-01-01", OPEN),
    ]
    export_table.overwrite(make_history_df(spark, *versions))
    assert export_table.location.names() == [
        "end_date__=2021-01-01",
        f"end_date__={OPEN}",
    ]
    assert collect_rows(export_table.read()) == Counter(versions)


def test_dated_folders_support_multiple_appends_per_day(spark, workspace):
    root = workspace.folder / "a b" / "2020"
    for rows in [
        [(1, day("2024-02-09"))],
        [(2, day("2024-02-09")), (3, day("2024-12-31"))],
    ]:
        append_to_dated_folders(
            create_local_df(spark, rows, "id bigint, loaded date"), "loaded", root
        )
    assert {name.rpartition("/")[0] for name in list_data_files(root)} == {
        "2024/02/09",
        "2024/12/31",
    }
    result_df = read_dated_folders(root, spark.range(0).schema, "loaded").select(
        "id", "loaded"
    )
    assert collect_rows(result_df) == Counter(
        [(1, day("2024-02-09")), (2, day("2024-02-09")), (3, day("2024-12-31"))]
    )
