"""Queries for schema management, input file validation and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.versions import END_DATE
from annals.operators import deliveries, drafting
from annals.operators.lines import LineParser
from annals.plans import reports, screening
from annals.queries.lake import (
    FILE_KEY,
    SEPARATOR,
    Workspace,
    read_registry,
    read_table,
)
from annals.sources.dated_folders import (
    FOLDER,
    append_to_dated_folders,
    read_dated_folders,
)
from annals.sources.delimited import read_delimited, with_file_position
from annals.sources.line_archive import restore_files
from annals.sources.schemas import declared_schema
from annals.storage.exports import write_delimited
from annals.storage.formats import delimited_text
from annals.storage.scratch import checkpoint, new_scratch_folder
from annals.storage.tables import Table

_PAYMENT_LINE = (
    "payment_id:long,member_id:long,paid_at:timestamp,value_date:date,"
    "amount:double,fee_rate:float,units:int,settled:boolean,channel:string"
)
_PAYMENT_RECORD = (
    "seq:long,load_date:date,payment_id:long,leg:int,member_id:long,paid_at:timestamp,value_date:date,"
    "amount:double,fee_rate:float,settled:boolean,channel:string,memo:string"
)
_WORD = "id:string,word:string,tag:string"


def registry_schema_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and types of each schema's latest version, identifying unsupported types."""
    return read_registry(spark, data_dir).columns()


def history_schema_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's declared schema and the derived schema of its history table."""
    return read_registry(spark, data_dir).declarations(flag_column="flag")


def schema_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive schema versions. Reordering counts as a change because files are read by position."""
    return read_registry(spark, data_dir).version_changes()


def feed_schema_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of the member and payment files, and write a schema file for each feed."""
    folder = new_scratch_folder(spark, "schema_drafts")

    def infer_and_write_schema(feed_name: str, header: bool) -> DataFrame:
        fields = checkpoint(
            drafting.infer_fields(
                read_table(spark, data_dir, feed_name), SEPARATOR, header
            )
        )
        (folder / f"{feed_name}.schema").write_text(drafting.format_schema_spec(fields))
        return fields.select(F.lit(feed_name).alias("feed"), "*")

    return infer_and_write_schema("member_lines", header=True).union(
        infer_and_write_schema("payment_lines", header=False)
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each member file's header against the registry schema."""
    schema = read_registry(spark, data_dir).latest("member_change")
    return deliveries.check_headers(
        read_table(spark, data_dir, "member_lines"), schema, SEPARATOR
    )


def payment_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment lines that match the schema, and quarantine and return the rest."""
    workspace = Workspace(spark, "line_quarantine")
    schema = read_registry(spark, data_dir).latest("payment")
    accepted_table = Table(*workspace.place("payments"))
    quarantine_table = Table(*workspace.place("quarantine"))
    raw_lines = read_table(spark, data_dir, "payment_lines").select(
        "file_id", "line_no", "line"
    )
    screening.quarantine_lines(
        raw_lines, LineParser(schema, SEPARATOR), accepted_table, quarantine_table
    )
    return quarantine_table.read()


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts and the total amount per payment file for reconciliation with the sender."""
    raw_lines = read_table(spark, data_dir, "payment_lines")
    parser = LineParser(declared_schema(_PAYMENT_LINE), SEPARATOR)
    totals = deliveries.compute_control_totals(
        raw_lines, parser, "payment_id", "amount"
    )
    replacement_counts = deliveries.times_replaced(raw_lines, FILE_KEY)
    return replacement_counts.select(
        "file_id", (F.col("times_replaced") > 0).alias("replaced")
    ).join(totals, "file_id")


def duplicate_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payment files that duplicate an earlier file's content, regardless of name or date."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, "payment_lines"))


def dated_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments to ``yyyy/MM/dd`` folders, then scan the root folder and summarize each date."""
    payments = read_table(spark, data_dir, "payments")
    root = new_scratch_folder(spark, "dated_folders")
    append_to_dated_folders(payments, "load_date", root)
    return (
        read_dated_folders(root, payments.drop("load_date").schema, "load_date")
        .groupBy(FOLDER, "load_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("payment_id").alias("payment_ids"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def history_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as delimited text partitioned by end date, and read it back as a table."""
    export = Table(
        *Workspace(spark, "history_export").place("member_history"),
        [END_DATE],
        delimited_text(SEPARATOR),
    )
    export.overwrite(read_table(spark, data_dir, "member_history"))
    return export.read()


def typed_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the payments through delimited text, covering all eight column types."""
    folder = new_scratch_folder(spark, "typed_export")
    write_delimited(
        read_table(spark, data_dir, "payments"), folder, SEPARATOR, header=True
    )
    return read_delimited(
        spark, folder, declared_schema(_PAYMENT_RECORD), SEPARATOR, header=True
    )


def distinct_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated word records sorted by id, and return them with their output positions."""
    folder = new_scratch_folder(spark, "sorted_export")
    schema = declared_schema(_WORD)
    word_lines = read_table(spark, data_dir, "word_lines")
    source_folder = (folder / "words").make_folder()
    for delivery in restore_files(
        word_lines,
        folder / "sent",
        F.lit("all"),
        F.col("file_id"),
        ",".join(schema.names),
    ):
        delivery.deliver_to(source_folder)
    reports.export_distinct_sorted(source_folder, folder / "sorted", "id", schema.names)
    return with_file_position(
        read_delimited(spark, folder / "sorted", schema, ",", header=False), "position"
    )
