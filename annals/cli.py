"""The ``annals`` CLI, with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from annals.functions.dates import iso_day
from annals.functions.versions import END_DATE
from annals.plans import maintenance, reports
from annals.plans.lineage import LineageLog
from annals.plans.loads import RAW_FORMAT, LoadJob, run_load
from annals.plans.takeover import migrate_text_table
from annals.plans.withdrawal import DeliveryLog
from annals.session import build_session
from annals.sources.landing import LandingFolder
from annals.sources.registry import SchemaRegistry
from annals.sources.schemas import declared_schema
from annals.storage.definitions import TableMismatch
from annals.storage.formats import PARQUET, delimited_text
from annals.storage.history import HistoryTable
from annals.storage.locations import Location
from annals.storage.publishing import TransactionalTable
from annals.storage.tables import Table, read_source

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Invalid arguments are rejected before Spark starts."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.app_name), args)
    except TableMismatch as error:
        raise SystemExit(f"refused: {error}") from None


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pending files from a landing folder in history (d), full refresh (f) or incremental (i) mode."""
    job = LoadJob(
        **{field.name: getattr(args, field.name) for field in fields(LoadJob)}
    )
    resolve_schema = (
        SchemaRegistry(read_source(spark, args.registry)).latest
        if args.registry
        else declared_schema
    )
    formats = {
        "parquet": PARQUET,
        "text": delimited_text(job.value_separator),
        "delivered": RAW_FORMAT,
    }
    result = run_load(spark, job, resolve_schema, args.run_date, formats[args.store_as])
    print(
        result.outcome
        if result.records is None
        else f"{result.outcome}: {result.records} records"
    )


def _set_aside(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine files in a landing folder that repeatedly fail to load, unblocking later files."""
    for batch in LandingFolder(Location(spark, args.source_location)).set_aside(
        args.reason
    ):
        print(f"set aside: {batch.folder}")


def _run_group_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the group counts defined in a config file to the source table's companion table."""
    config = reports.GroupCountConfig.from_properties(
        Location(spark, args.config_file).read_text()
    )
    reports.append_group_count(spark, args.app_name, config)


def _run_survivor_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the counts of surviving passengers by sex and by travel class."""
    lineage = args.lineage_table and LineageLog(
        Table(spark, args.lineage_table), args.app_name
    )
    reports.refresh_survivor_reports(
        spark, args.source_db, args.source_table, args.report_db, lineage
    )


def _run_sorted_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate the rows of CSV files and export them in sorted order."""
    reports.export_distinct_sorted(
        Location(spark, args.source), Location(spark, args.output), args.sort_by
    )


def _run_recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete a history table run that was interrupted while publishing."""
    _open_history_table(spark, args).recover()


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep at most one version per key and day; removed rows are written to <table>__removed."""
    history = _open_history_table(spark, args)
    removed_table = Table(
        spark,
        f"{history.name}__removed",
        f"{history.location}.removed",
        [maintenance.AFTER_RUN],
    )
    maintenance.repair(history, removed_table)


def _run_rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back all runs on a history table after the given date."""
    maintenance.roll_back(_open_history_table(spark, args), args.day)


def _run_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Revert one logged delivery in a history table; changed versions are written to <table>__corrections."""
    print(
        f"{DeliveryLog(_open_history_table(spark, args)).withdraw(args.day).count()} corrections"
    )


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Migrate history from a text table, defined by a CREATE TABLE statement, to a new table."""
    history = HistoryTable(
        spark, args.table, args.location, args.primary_key.split(",")
    )
    migrate_text_table(Location(spark, args.definition_file).read_text(), history)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move versions closed before the given date to an archive table."""
    archive_table = TransactionalTable(
        spark, args.archive_table, args.archive_location, [END_DATE]
    )
    maintenance.archive_before(
        _open_history_table(spark, args), archive_table, args.day
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the values in all versions of the keys listed in a table or Parquet folder."""
    maintenance.erase_values(
        _open_history_table(spark, args), read_source(spark, args.erased_keys)
    )


def _open_history_table(spark: SparkSession, args: argparse.Namespace) -> HistoryTable:
    return HistoryTable.open(
        spark, args.table, args.location, args.primary_key.split(",")
    )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, not {text!r}")
    return text.lower() == "true"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "annals", description="Load feeds into a data lake and keep their history."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    arg_types = {
        "flag_exists": _parse_bool,
        "header_exists": _parse_bool,
        "day": iso_day,
    }

    def add_command(
        name: str, handler: CommandHandler, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, app_name=f"annals {name}")
        for positional in positionals:
            subparser.add_argument(positional, type=arg_types.get(positional, str))
        return subparser

    load_parser = add_command(
        "load", _run_load, *[field.name for field in fields(LoadJob)]
    )
    load_parser.add_argument(
        "--registry",
        help="table or Parquet folder of registry responses; without it, schema_name is the schema, as name:type,...",
    )
    load_parser.add_argument(
        "--run-date",
        type=iso_day,
        default=dt.datetime.now(dt.UTC).date(),
        help="default: today in UTC",
    )
    load_parser.add_argument(
        "--store-as",
        choices=["parquet", "text", "delivered"],
        default="parquet",
        help="format of a new target; delivered keeps the files in yyyy/MM/dd folders; default: %(default)s",
    )

    set_aside_parser = add_command("set-aside", _set_aside, "source_location")
    set_aside_parser.add_argument(
        "--reason", help="kept with the files; default: the error of the last attempt"
    )

    add_command("group-count", _run_group_count, "app_name", "config_file")

    survivor_parser = add_command(
        "survivor-reports",
        _run_survivor_reports,
        "app_name",
        "source_db",
        "source_table",
    )
    survivor_parser.add_argument(
        "--report-db", default="reporting", help="default: %(default)s"
    )
    survivor_parser.add_argument(
        "--lineage-table", help="record here which columns the reports were made from"
    )

    export_parser = add_command(
        "sorted-export", _run_sorted_export, "app_name", "source", "output"
    )
    export_parser.add_argument("--sort-by", default="id", help="default: %(default)s")

    history_args = ("table", "location", "primary_key")
    add_command("recover", _run_recover, *history_args)
    add_command("repair", _run_repair, *history_args)
    add_command("roll-back", _run_rollback, *history_args, "day")
    add_command("withdraw", _run_withdraw, *history_args, "day")
    add_command("take-over", _run_migrate, *history_args, "definition_file")
    add_command(
        "archive", _archive, *history_args, "day", "archive_table", "archive_location"
    )
    add_command("erase", _run_erase, *history_args, "erased_keys")
    return parser
