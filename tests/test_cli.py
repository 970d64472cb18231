"""Tests for the command-line interface. All input files are synthetic."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from annals import cli
from annals.operators.frames import create_local_df
from annals.storage.definitions import read_folder
from annals.storage.tables import Table
from tests.support import OPEN, drop_catalog_entry, write_text_files, collect_rows


def annals(*args: object) -> None:
    cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    "command",
    [
        "",
        "group-count app",
        "group-count app file extra",
        "load true true id",
        "roll-back t /t id 2024-02-30",
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(monkeypatch, command):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit, match="2"):
        annals(*command.split())


def test_loads_and_maintains_history_table(spark, workspace, capsys):
    _, table, location = workspace.place("members")
    _, archive, archive_location = workspace.place("archive")
    load_args = [
        "true",
        "false",
        "id",
        "id:long,city:string,op:string",
        workspace.landing,
        *table.split("."),
        location,
        "d",
    ]
    for month, lines in enumerate(["1;Oslo;I\n2;Bern;I", "1;Rome;U", "1;;D"], start=1):
        write_text_files(workspace.landing, {"members.txt": lines})
        annals(
            "load",
            *load_args,
            ";",
            "op",
            "I",
            "U",
            "D",
            "--run-date",
            f"2024-0{month}-01",
        )
    assert capsys.readouterr().out.splitlines()[0] == "loaded: 2 records"

    spark.range(2, 3).write.parquet(str(workspace.folder / "erased"))
    annals("recover", table, location, "id")
    annals("roll-back", table, location, "id", "2024-02-15")
    annals("repair", table, location, "id")
    annals("erase", table, location, "id", workspace.folder / "erased")
    annals("archive", table, location, "id", "2024-02-15", archive, archive_location)
    assert collect_rows(spark.table(table)) == Counter(
        [(1, "Rome", "2024-02-01", OPEN), (2, None, "2024-01-01", OPEN)]
    )
    assert collect_rows(spark.table(archive)) == {
        (1, "Oslo", "2024-01-01", "2024-02-01"): 1
    }


def test_load_supports_schema_registry_and_text_storage(
    spark, workspace, awkward_lake, capsys
):
    _, table, location = workspace.place("members")
    write_text_files(workspace.landing, {"members.txt": "1|Ada|36|1 Way|i"})
    for schema in ("withdrawn", "member_change"):
        load_args = [
            "true",
            "false",
            "id",
            schema,
            workspace.landing,
            *table.split("."),
            location,
            "f",
            "|",
            "flag",
            *"iud",
        ]
        annals(
            "load",
            *load_args,
            "--registry",
            f"{awkward_lake}/schema_versions.parquet",
            "--store-as",
            "text",
        )
    assert capsys.readouterr().out.splitlines() == ["no_schema", "loaded: 1 records"]
    assert collect_rows(spark.read.text(spark.table(table).inputFiles())) == {
        ("1|Ada|36|1 Way|i",): 1
    }


def test_report_commands_write_expected_output(spark, workspace):
    database = workspace.database
    source = Table(*workspace.place("passengers"))
    source.append(
        create_local_df(spark, [(1, "f", 2)], "survived int, sex string, pclass int")
    )
    config = f"tableName={source.name}\ngroupByColumn=SEX\naggregateColumn=pclass"
    write_text_files(
        workspace.folder,
        {"count.properties": config, "words.csv": "id,word\n9,a\n10,b\n9,a"},
    )

    annals("group-count", "count", workspace.folder / "count.properties")
    options = ["--report-db", database, "--lineage-table", f"{database}.log"]
    annals("survivor-reports", "survivors", database, "passengers", *options)
    annals(
        "sorted-export",
        "export",
        workspace.folder / "words.csv",
        workspace.folder / "sorted",
    )
    assert collect_rows(spark.table(f"{source.name}_agg")) == {("f", "1"): 1}
    assert collect_rows(spark.table(f"{database}.survival_by_pclass")) == {(2, 1): 1}
    assert {row.source_table for row in spark.table(f"{database}.log").collect()} == {
        source.name
    }
    assert [
        row.value for row in spark.read.text(str(workspace.folder / "sorted")).collect()
    ] == ["10,b", "9,a"]


def test_group_count_reads_table_loaded_by_another_process(workspace, tmp_path):
    def run_in_subprocess(*args: object) -> None:
        env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
        command = [sys.executable, "-m", "annals", *map(str, args)]
        subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)

    members_dir = workspace.folder / "members"
    write_text_files(workspace.landing, {"members.txt": "1|Oslo\n2|Oslo"})
    write_text_files(
        workspace.folder,
        {
            "count.properties": f"tableName={members_dir}\ngroupByColumn=city\naggregateColumn=id"
        },
    )
    load_args = [
        "false",
        "false",
        "id",
        "id:long,city:string",
        workspace.landing,
        "default",
        "members",
        members_dir,
        "d",
        "|",
    ]
    run_in_subprocess("load", *load_args, "flag", *"iud", "--store-as", "text")
    run_in_subprocess("group-count", "count", workspace.folder / "count.properties")
    assert collect_rows(read_folder(workspace.folder / "members_agg")) == {
        ("Oslo", "2"): 1
    }


def test_survivor_reports_resolve_tables_by_path(spark, workspace):
    passengers_df = create_local_df(
        spark, [(1, "f", 2)], "survived int, sex string, pclass int"
    )
    for run_count in (1, 2):
        passengers_df.write.parquet(str(workspace.folder / "passengers"), mode="append")
        annals(
            "survivor-reports",
            "survivors",
            workspace.folder,
            "passengers",
            "--report-db",
            workspace.database,
        )
        drop_catalog_entry(Table(spark, f"{workspace.database}.survival_by_pclass"))
        assert collect_rows(
            read_folder(workspace.folder / workspace.database / "survival_by_pclass")
        ) == {(2, run_count): 1}


def test_migrates_text_table_and_rejects_or_quarantines_bad_loads(
    spark, workspace, capsys
):
    _, table, location = workspace.place("members")
    ddl = f"""CREATE TABLE old (id int, city string, start_date__ string) PARTITIONED BY (end_date__ string)
        STORED AS TEXTFILE LOCATION '{workspace.folder}/old'"""
    write_text_files(
        workspace.folder,
        {"old.sql": ddl, f"old/end_date__={OPEN}/0": "1\x01Oslo\x012024-01-01"},
    )
    annals("take-over", table, location, "id", workspace.folder / "old.sql")

    def load(schema: str) -> None:
        annals(
            "load",
            "false",
            "false",
            "id",
            schema,
            workspace.landing,
            *table.split("."),
            location,
            "d",
            *"|fiud",
        )

    write_text_files(
        workspace.landing, {"members.gz": "deliberately corrupted for the test"}
    )
    with pytest.raises(SystemExit, match="refused: .*'city'"):
        load("id:int")
    with pytest.raises(Exception, match="not a gzip file"):
        load("id:int,city:string")
    annals(
        "set-aside", workspace.landing, "--reason", "the sender will deliver it again"
    )
    load("id:int,city:string")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == ["set aside", "loaded"]
    assert collect_rows(spark.table(table)) == {(1, "Oslo", "2024-01-01", OPEN): 1}
