"""Tests for splitting input into valid and quarantined records, and for schema inference."""

from __future__ import annotations

from annals.operators import drafting
from annals.operators.frames import create_local_df
from annals.operators.lines import LineParser
from annals.plans import screening
from annals.queries.lake import MEMBER_FEED, read_registry, read_table
from annals.queries.lake_sql import PAYMENT_FIELDS, PAYMENT_RECORDS
from annals.sources.schemas import declared_schema
from annals.storage.tables import Table
from tests.support import assert_matches_sql


def test_every_non_blank_line_is_parsed_or_quarantined(spark, workspace, awkward_lake):
    valid_table = Table(*workspace.place("good"))
    quarantine_table = Table(*workspace.place("bad"))
    lines_df = read_table(spark, awkward_lake, "payment_lines").select(
        "file_id", "line_no", "line"
    )
    screening.quarantine_lines(
        lines_df,
        LineParser(read_registry(spark, awkward_lake).latest("payment"), "|"),
        valid_table,
        quarantine_table,
    )
    valid_records_sql = f"SELECT file_id, line_no, {', '.join(PAYMENT_FIELDS)} FROM ({PAYMENT_RECORDS}) WHERE sound"
    assert_matches_sql(valid_table.read(), valid_records_sql, awkward_lake)
    combined_df = (
        valid_table.read()
        .select("file_id", "line_no")
        .union(quarantine_table.read().select("file_id", "line_no"))
    )
    assert_matches_sql(
        combined_df,
        "SELECT file_id, line_no FROM payment_lines WHERE trim(line, ' ') <> ''",
        awkward_lake,
    )


def test_valid_feed_has_one_row_per_non_conflicting_date_and_id(
    spark, workspace, awkward_lake
):
    valid_table = Table(*workspace.place("good"))
    quarantine_table = Table(*workspace.place("bad"))
    screening.quarantine_conflicts(
        read_table(spark, awkward_lake, "member_feed"),
        MEMBER_FEED,
        "feed_date",
        valid_table,
        quarantine_table,
    )
    non_conflicting_sql = """
        FROM (SELECT DISTINCT feed_date, id, name, age, address, flag FROM member_feed WHERE id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY feed_date, id) = 1"""
    assert not valid_table.read().isEmpty()
    assert_matches_sql(
        valid_table.read().drop("seq", "changed_at"), non_conflicting_sql, awkward_lake
    )


def test_schema_inference_tolerates_five_percent_invalid_values_and_produces_valid_spec(
    spark,
):
    records = [f"{i}|{i}|2024-02-29||true" for i in range(18)] + [
        "18|1.5|||no",
        "x|2.5|||no",
        "1|2",
    ]
    lines_df = create_local_df(
        spark,
        enumerate(["Id|a,b:c|ID", *records], start=1),
        "line_no bigint, line string",
    )
    fields_df = drafting.infer_fields(lines_df, "|", header=True)
    assert sorted(map(tuple, fields_df.collect())) == [
        (1, "Id", "long", 20, 1),
        (2, "a,b:c", "double", 20, 0),
        (3, "ID", "date", 18, 0),
        (4, "c4", "string", 0, 0),
        (5, "c5", "string", 20, 0),
    ]
    assert declared_schema(drafting.format_schema_spec(fields_df)).names == [
        "id",
        "a_b_c",
        "id_3",
        "c4",
        "c5",
    ]
