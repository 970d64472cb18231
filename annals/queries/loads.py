"""End-to-end loads, from delivered files or feeds to published tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, fields, replace
from functools import cache, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.quoting import quote_table
from annals.functions.versions import END_DATE
from annals.operators import deliveries
from annals.operators.frames import create_local_df, collect_distinct_dates
from annals.operators.lookups import SizedLookup
from annals.plans.loads import (
    RAW_FORMAT,
    LOAD_DATE,
    Load,
    LoadJob,
    prepare_load,
    run_load,
)
from annals.plans.reports import (
    GroupCountConfig,
    append_group_count,
    refresh_survivor_reports,
)
from annals.queries.lake import (
    FILE_KEY,
    MEMBER_EXTRACT,
    MEMBER_FEED,
    MEMBER_HEADER,
    MEMBER_KEY,
    RUN_DATE,
    SEPARATOR,
    Workspace,
    read_latest_extract,
    read_registry,
    read_table,
)
from annals.session import run_concurrently
from annals.sources.delimited import FILE_NAME
from annals.sources.landing import LandingFolder
from annals.sources.line_archive import FileDelivery, archived_name, restore_files
from annals.storage.formats import PARQUET, FileFormat, delimited_text
from annals.storage.history import HistoryTable
from annals.storage.leases import Lease
from annals.storage.locations import Location
from annals.storage.scratch import checkpoint
from annals.storage.tables import Table


@dataclass(frozen=True)
class _SourceFormat:
    """File format settings for one source system."""

    schema_name: str
    primary_key: str
    header: str | None
    flagged: bool

    def job(self, workspace: Workspace, process: str, table: str) -> LoadJob:
        """Build a job that loads this source's files from the workspace's landing folder into ``table``."""
        return LoadJob(
            flag_exists=self.flagged,
            header_exists=self.header is not None,
            primary_key=self.primary_key,
            schema_name=self.schema_name,
            source_location=str(workspace.landing.make_folder()),
            target_db=workspace.database,
            target_table=table,
            destination=str(workspace.folder / table),
            process=process,
            value_separator=SEPARATOR,
        )

    def load(
        self,
        workspace: Workspace,
        data_dir: str,
        process: str,
        table: str,
        file_format: FileFormat = PARQUET,
    ) -> Load:
        schema = read_registry(workspace.spark, data_dir).latest(self.schema_name)
        return prepare_load(
            workspace.spark, self.job(workspace, process, table), schema, file_format
        )

    def daily_drops(self, lines: DataFrame, workspace: Workspace) -> list[FileDelivery]:
        """Restore the files as one batch per day, naming each file by its id."""
        return restore_files(
            lines,
            workspace.folder / "sent",
            F.col("drop_date"),
            F.col("file_id"),
            self.header,
        )

    def named_drops(self, lines: DataFrame, folder: Location) -> list[FileDelivery]:
        """Restore the files under their original names. Files with the same date and name go in separate batches."""
        sort_key = F.lpad(
            _MOST_NAMESAKES - F.col("times_replaced"), len(str(_MOST_NAMESAKES)), "0"
        )
        batch_label = F.concat_ws("_", "drop_date", sort_key)
        return restore_files(
            _with_overwrite_count(lines),
            folder,
            batch_label,
            F.col(FILE_NAME),
            self.header,
        )

    def send(self, lines: DataFrame, workspace: Workspace, load: Load) -> None:
        _deliver_and_load(self.daily_drops(lines, workspace), workspace, load.run)


class _SimulatedCrash(Exception):
    """Raised to simulate a process crash during a run."""


class _StaleLease(Lease):
    """A lease that is left expired instead of released, simulating a crashed process."""

    def _release(self) -> None:
        self._file(self.number).set_modified_ms(0)


class _InterruptedHistory(HistoryTable):
    """A history table that calls ``on_publish`` after a run is written but before the catalog is updated."""

    def __init__(self, history: HistoryTable, on_publish: Callable[[], None]):
        super().__init__(history.spark, history.name, history.location, history.keys)
        self.state = history.state
        self._interruption = on_publish

    def finish_run(self) -> None:
        if self.state.latest(self.location) is not self.state:
            self._interruption()
        super().finish_run()


# Row numbers are 32-bit integers.
_MOST_NAMESAKES = 2**31 - 1

_MEMBERS = _SourceFormat("member_change", "id", header=MEMBER_HEADER, flagged=True)
_PAYMENTS = _SourceFormat("payment", "payment_id", header=None, flagged=False)
_SENDERS = {"member_lines": _MEMBERS, "payment_lines": _PAYMENTS}


def delta_load_flagged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's member CDC files from a landing folder and return the resulting history."""
    return _load_member_history(Workspace(spark, "flagged_files"), data_dir, PARQUET)


def delta_load_text_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the member CDC files into a delimited text history, for consumers that cannot read Parquet.

    The text format does not distinguish empty strings from nulls, so both are stored as null.
    """
    return _load_member_history(
        Workspace(spark, "text_history"), data_dir, delimited_text(SEPARATOR)
    )


def delta_load_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily member loads and return every quarantined line with its rejection reason."""
    workspace = Workspace(spark, "rejected_lines")
    load = _MEMBERS.load(workspace, data_dir, "d", "members")
    _MEMBERS.send(read_table(spark, data_dir, "member_lines"), workspace, load)
    file_id = F.col(FILE_NAME).cast("long").alias("file_id")
    return load.rejects.read().select(
        "run_date", file_id, "line", "reason", "bad_columns"
    )


def delta_load_unflagged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and update a payment history from headerless files without CDC flags.

    A file redelivered before the day's run overwrites the file of the same name in the landing folder.
    """
    workspace = Workspace(spark, "unflagged_files")
    load = _PAYMENTS.load(workspace, data_dir, "d", "payments")
    lines = _with_overwrite_count(read_table(spark, data_dir, "payment_lines"))
    _PAYMENTS.send(lines.filter("times_replaced = 0"), workspace, load)
    return load.table.read()


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table with each day's member files and return its final contents."""
    workspace = Workspace(spark, "full_refresh")
    load = _MEMBERS.load(workspace, data_dir, "f", "members")
    _MEMBERS.send(read_table(spark, data_dir, "member_lines"), workspace, load)
    return load.table.read()


def incremental_dated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's payment files incrementally into a table partitioned by year, month and day.

    Every file is delivered and loaded. Files with the same date and name are loaded in separate runs, oldest
    first, and each replaces the previous one.
    """
    workspace = Workspace(spark, "dated_load")
    load = _PAYMENTS.load(workspace, data_dir, "i", "payments")
    batches = _PAYMENTS.named_drops(
        read_table(spark, data_dir, "payment_lines"), workspace.folder / "sent"
    )
    _deliver_and_load(batches, workspace, load.run)
    loaded_df = load.table.read()
    data_columns = loaded_df.drop(
        LOAD_DATE, FILE_NAME, *load.table.partition_by
    ).columns
    return loaded_df.select(
        LOAD_DATE, archived_name(FILE_NAME).alias(FILE_NAME), *data_columns
    )


def dated_lake_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily member files into a lake of plain yyyy/MM/dd folders created by another program.

    The first day is seeded as that program's output. The last day is redelivered to show the load is idempotent.
    """
    workspace = Workspace(spark, "dated_lake")
    lines = read_table(spark, data_dir, "member_lines")
    batches = _MEMBERS.named_drops(lines, workspace.folder / "sent")
    if seed_batches := [
        batch
        for batch in batches
        if _get_delivery_date(batch) == _get_delivery_date(batches[0])
    ]:
        seed_batches[-1].deliver_to(
            workspace.folder
            / "members"
            / _get_delivery_date(batches[0]).replace("-", "/")
        )
        last_day_lines = lines.filter(
            F.col("drop_date") == _get_delivery_date(batches[-1])
        )
        batches = batches[len(seed_batches) :] + _MEMBERS.named_drops(
            last_day_lines, workspace.folder / "sent_again"
        )
    load = _MEMBERS.load(workspace, data_dir, "i", "members", RAW_FORMAT)
    _deliver_and_load(batches, workspace, load.run)
    return load.table.read().withColumn(FILE_NAME, archived_name(FILE_NAME))


def load_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load members and passengers, then build three reports from their storage paths, without catalog entries."""
    workspace = Workspace(spark, "load_then_report")
    get_schema = cache(read_registry(spark, data_dir).latest)
    job = _MEMBERS.job(workspace, "d", "member_versions")
    passengers = Table(*workspace.place("passengers"))
    batches = _MEMBERS.daily_drops(
        read_table(spark, data_dir, "member_lines"), workspace
    )
    _deliver_and_load(
        batches, workspace, lambda run_date: run_load(spark, job, get_schema, run_date)
    )
    if not batches:
        run_load(spark, job, get_schema, RUN_DATE)
    passengers.overwrite(read_table(spark, data_dir, "passengers"))
    for name in (job.target, passengers.name):
        spark.sql(f"DROP TABLE {quote_table(name)}")

    config = GroupCountConfig(
        job.destination, END_DATE, "address", side_table_name=f"{job.target}_agg"
    )
    tables = {
        "member_versions_agg": append_group_count(spark, "versions by end date", config)
    }
    tables |= refresh_survivor_reports(
        spark, str(workspace.folder), "passengers", workspace.database
    )
    columns = [F.col("group_value").cast("string"), F.col("n").cast("long")]
    report_dfs = [
        table.read()
        .toDF("group_value", "n")
        .select(F.lit(report).alias("report"), *columns)
        for report, table in tables.items()
    ]
    return reduce(DataFrame.union, report_dfs)


def load_job_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configured load job on all files from its source and report each outcome.

    Databases and destinations are redirected to a workspace so that every job starts with a new table.
    """
    workspace = Workspace(spark, "dispatch")
    get_schema = cache(read_registry(spark, data_dir).latest)

    @cache
    def prepare_landing_folder(source: str, header_exists: bool) -> Location:
        if source not in _SENDERS:
            return workspace.folder / "never_delivered"
        folder = workspace.folder / f"{source}_{'headed' if header_exists else 'plain'}"
        header = (_SENDERS[source].header or "header") if header_exists else None
        lines = read_table(spark, data_dir, source)
        for file_batch in restore_files(
            lines, folder / "sent", F.lit(RUN_DATE), F.col("file_id"), header
        ):
            file_batch.deliver_to(folder / "landing")
        return (folder / "landing").make_folder()

    report_rows = []
    for job_config in read_table(spark, data_dir, "load_jobs").collect():
        job = LoadJob(
            **{field.name: job_config[field.name] for field in fields(LoadJob)}
        )
        landing = LandingFolder(
            prepare_landing_folder(job.source_location, job.header_exists)
        )
        job = replace(
            job,
            source_location=str(landing.folder),
            target_db=workspace.create_database(
                f"{workspace.database}_{job.target_db}"
            ),
            destination=str(workspace.folder / "tables" / job.destination),
        )
        # Requeue processed batches: several jobs share a source, and each must load all of it.
        for batch in landing.processed():
            landing.requeue(batch)
        result = run_load(spark, job, get_schema, RUN_DATE)
        report_rows.append(
            (
                job_config.job_id,
                result.outcome,
                result.records,
                result.table and result.table.read().count(),
            )
        )
    return create_local_df(
        spark,
        report_rows,
        "job_id bigint, outcome string, records bigint, table_rows bigint",
    )


def delta_load_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a history table from an initial load of the CDC feed."""
    history = HistoryTable(
        *Workspace(spark, "first_run").place("member_history"), MEMBER_KEY
    )
    history.apply(
        MEMBER_FEED.changes(read_table(spark, data_dir, "member_feed")), RUN_DATE
    )
    return history.read()


def delta_load_same_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each pending batch in its own run, all with the same run date, and return the history."""
    history = Workspace(spark, "same_day_runs").stored_history(data_dir)
    feed = read_table(spark, data_dir, "member_feed")
    for feed_date in collect_distinct_dates(feed, "feed_date"):
        history.apply(
            MEMBER_FEED.changes(feed.filter(F.col("feed_date") == feed_date)),
            RUN_DATE,
            batch=f"feed-{feed_date}",
        )
    return history.read()


def delta_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during publishing, then recover, rerun the load and return the history."""
    history = Workspace(spark, "restart").stored_history(data_dir)
    changes = MEMBER_FEED.changes(read_table(spark, data_dir, "member_feed"))

    def simulate_crash() -> None:
        raise _SimulatedCrash

    failing_history = _InterruptedHistory(history, simulate_crash)
    failing_history.lease_type = _StaleLease
    with suppress(_SimulatedCrash):
        failing_history.apply(changes, RUN_DATE, batch=f"feed-{RUN_DATE}")

    # A new instance sees only the state that the first attempt persisted.
    restarted_history = HistoryTable(spark, history.name, history.location, MEMBER_KEY)
    restarted_history.recover()
    restarted_history.apply(changes, RUN_DATE)
    return restarted_history.read()


def history_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of a history table taken during and after two concurrent loads.

    While the CDC feed is being published, another thread starts loading the latest extract and a reader
    takes a snapshot. The result contains that snapshot (``seen`` is ``during``), which reflects the complete
    first run, and the final table (``after``), which reflects both runs applied in order.
    """
    history = Workspace(spark, "concurrent_runs").stored_history(data_dir)
    feed = MEMBER_FEED.changes(read_table(spark, data_dir, "member_feed"))
    extract = MEMBER_EXTRACT.changes(read_latest_extract(spark, data_dir))

    def open_history() -> HistoryTable:
        return HistoryTable(spark, history.name, history.location, MEMBER_KEY)

    thread_target = inheritable_thread_target(spark)
    load_futures = []
    snapshots = {}
    with ThreadPoolExecutor(2) as pool:

        def start_load_and_read() -> None:
            load_futures.append(
                pool.submit(
                    thread_target(open_history().apply), extract, RUN_DATE, "extract"
                )
            )
            snapshots["during"] = pool.submit(
                thread_target(lambda: checkpoint(open_history().read()))
            ).result()

        _InterruptedHistory(history, start_load_and_read).apply(feed, RUN_DATE, "feed")
        load_futures[0].result()
    snapshots["after"] = history.read()
    return reduce(
        DataFrame.union,
        [df.select(F.lit(phase).alias("seen"), "*") for phase, df in snapshots.items()],
    )


def _get_delivery_date(batch: FileDelivery) -> str:
    return batch.label.partition("_")[0]


def _deliver_and_load(
    batches: list[FileDelivery], workspace: Workspace, run: Callable[[str], object]
) -> None:
    """Deliver each batch to the landing folder, calling ``run`` with its delivery date after each one."""
    for batch in batches:
        batch.deliver_to(workspace.landing)
        run(_get_delivery_date(batch))


def _with_overwrite_count(lines: DataFrame) -> DataFrame:
    """Add ``times_replaced``, the number of later files with the same date and name as each line's file."""
    return SizedLookup.of(deliveries.times_replaced(lines, FILE_KEY), ["file_id"]).join(
        lines
    )


def _load_member_history(
    workspace: Workspace, data_dir: str, file_format: FileFormat
) -> DataFrame:
    spark = workspace.spark
    _, batches, schema = run_concurrently(
        spark,
        lambda: workspace.stored_history(data_dir, file_format),
        lambda: _MEMBERS.daily_drops(
            read_table(spark, data_dir, "member_lines"), workspace
        ),
        lambda: read_registry(spark, data_dir).latest(_MEMBERS.schema_name),
    )
    load = prepare_load(spark, _MEMBERS.job(workspace, "d", "member_history"), schema)
    _deliver_and_load(batches, workspace, load.run)
    return load.table.read()
