"""Tests for delimited text ingestion: reading lines, splitting fields and parsing typed records.

All malformed lines and fields are synthetic test data.
"""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from annals.functions.text import parse_field, split_fields
from annals.operators.frames import create_local_df
from annals.operators.lines import LineParser, validate_records
from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY
from annals.sources.delimited import read_lines
from annals.sources.line_archive import archived_name, restore_files
from annals.sources.schemas import COLUMN_TYPES, declared_schema
from tests.support import (
    list_data_files,
    write_text_files,
    local_path,
    get_query_plan,
    collect_rows,
)

SCHEMA = declared_schema("id:long,city:string,age:int")


def make_lines_df(spark, *lines):
    return create_local_df(spark, [(line,) for line in lines], "line string")


@pytest.mark.parametrize("separator", ["|", ",", "\t", "\x01", "^", "§"])
def test_split_fields_round_trips_csv_writer_output(spark, separator):
    rng = random.Random(0)
    alphabet = ["a", " ", '"', "\\", separator, "$1", "\u00e9", "\u2028"]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(records)
    fields_df = make_lines_df(spark, *buffer.getvalue().split("\n")[:-1]).select(
        split_fields(F.col("line"), separator)
    )
    assert [row[0] for row in fields_df.collect()] == records


def test_split_fields_preserves_unmatched_quotes_and_long_fields(spark):
    long_field = 'x|"' * 100_000
    escaped = long_field.replace('"', '""')
    fields_df = make_lines_df(spark, 'a"b|c', '"open|c', f'"{escaped}"|').select(
        split_fields(F.col("line"), "|")
    )
    assert [row[0] for row in fields_df.collect()] == [
        ['a"b', "c"],
        ['"open', "c"],
        [long_field, ""],
    ]


def test_split_fields_supports_multi_character_separator(spark):
    assert make_lines_df(spark, 'a|b||"c||d"||').select(
        split_fields(F.col("line"), "||")
    ).first()[0] == ["a|b", "c||d", ""]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"+007": "7", "-2147483648": "-2147483648"},
            ["2147483648", " 1", "1.0", "1e1", "\u0661", "-"],
        ),
        (
            "long",
            {"9223372036854775807": "9223372036854775807"},
            ["9223372036854775808", "1L"],
        ),
        (
            "double",
            {"12.50": "12.5", "-3": "-3.0"},
            ["1e3", "NaN", "Infinity", "1,5", "1.5d", "0x1p3"],
        ),
        ("float", {"0.0125": "0.0125"}, ["1.5f"]),
        ("boolean", {"TRUE": "true", "False": "false"}, ["t", "1", "yes", "true "]),
        (
            "date",
            {"2024-02-29": "2024-02-29"},
            ["2023-02-29", "2024-2-3", "2024", "2024-02-29T"],
        ),
        (
            "timestamp",
            {"2024-03-10 13:05:00.25": "2024-03-10 13:05:00.25"},
            ["2024-03-10", "2024-03-10 13:05:60"],
        ),
        ("string", {" NULL ": " NULL "}, []),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, readable, unreadable):
    fields_df = make_lines_df(spark, "", *readable, *unreadable)
    parsed_df = fields_df.select(
        "line", parse_field(F.col("line"), COLUMN_TYPES[kind]).cast("string")
    )
    assert dict(parsed_df.collect()) == {**readable, **dict.fromkeys(["", *unreadable])}


def test_parser_keeps_valid_fields_and_reports_errors(spark):
    parsed_df = LineParser(SCHEMA, "|").parse(
        make_lines_df(spark, "1|Oslo|30", "||", "  ", "2|Rome", "3|a|4|b", "x|Bern|y")
    )
    assert [
        (*row.record, row.reason, row.bad_columns) for row in parsed_df.collect()
    ] == [
        (1, "Oslo", 30, None, None),
        (None, None, None, None, None),
        (2, "Rome", None, "too_few_fields", None),
        (3, "a", 4, "too_many_fields", None),
        (None, "Bern", None, "unreadable_cell", "id,age"),
    ]


def test_malformed_line_filter_codegen_stays_under_jit_method_size_limit(
    spark, configure, capsys
):
    configure("spark.sql.adaptive.enabled", False)
    schema = declared_schema(
        ",".join(f"{type_name}_column:{type_name}" for type_name in COLUMN_TYPES)
    )
    parsed_df = LineParser(schema, "|").parse(
        spark.range(1).selectExpr("string(id) AS line")
    )
    parsed_df.filter("reason IS NOT NULL").drop("record").explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize("broadcast_bytes", [1_000, 0])
def test_validation_accepts_key_only_if_valid_records_do_not_conflict(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF_KEY, broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines_df = make_lines_df(
        spark,
        "1|Oslo|30",
        '01|"Oslo"|+30',
        "1|Rome|old",
        "2|Oslo|",
        "2|Oslo|",
        "2|Oslo|1",
        "|Bern|5",
    )
    result = validate_records(LineParser(SCHEMA, "|").parse(lines_df), ["id"])
    assert result.line_count == 7
    assert collect_rows(result.accepted) == {(1, "Oslo", 30): 1}
    assert collect_rows(result.rejected) == {
        ("1|Rome|old", "unreadable_cell", "age"): 1,
        ("2|Oslo|", "conflicting_key", None): 2,
        ("2|Oslo|1", "conflicting_key", None): 1,
        ("|Bern|5", "null_key", None): 1,
    }
    assert ("BroadcastHashJoin" in get_query_plan(result.rejected)) == (
        broadcast_bytes > 0
    )


def test_skips_only_first_line_of_each_file_as_header(workspace, configure):
    configure("spark.sql.files.maxPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    files = {
        "a b+.txt": "id\r\n1\r\nid\r\n\t",
        "blank": "\n2\n \n",
        "only": "id\n",
        "empty": "",
        "_uploading": "id\n9",
    }
    write_text_files(
        workspace.landing, {**files, "parts/one": "id\n3", "parts/two": "id\n4"}
    )
    local_path(workspace.landing / "packed.gz").write_bytes(gzip.compress(b"id\n5\n"))
    expected = {
        "a b+.txt": ["1", "id", "\t"],
        "blank": ["2"],
        "parts": ["3", "4"],
        "packed.gz": ["5"],
    }
    assert collect_rows(read_lines(workspace.landing, header=True)) == Counter(
        (name, line) for name, lines in expected.items() for line in lines
    )


def test_splits_large_file_across_partitions_and_skips_header_once(
    workspace, configure
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    write_text_files(workspace.landing, {"large": "\n".join(map(str, range(1_000)))})
    lines = (
        read_lines(workspace.landing, header=True)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(int(row.line) for row in lines) == list(range(1, 1_000))
    assert len({row.task for row in lines}) > 4


@pytest.mark.parametrize("header", [None, "line 1"])
def test_restores_archived_file_in_parts_with_bounded_line_count(
    spark, workspace, header
):
    archived_lines = [(line_no, f"line {line_no}") for line_no in range(25, 0, -1)]
    lines_df = create_local_df(spark, archived_lines, "line_no bigint, line string")
    (batch,) = restore_files(
        lines_df,
        workspace.folder / "sent",
        F.lit("monday"),
        F.lit("_a/b"),
        header,
        lines_per_part=10,
    )
    batch.deliver_to(workspace.landing)
    restored_df = read_lines(workspace.landing, header is not None).select(
        archived_name("file_name"), "line"
    )
    assert len(list_data_files(workspace.landing)) == 3
    assert collect_rows(restored_df) == Counter(
        ("_a/b", line) for _, line in archived_lines if line != header
    )
