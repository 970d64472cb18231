"""Tests for loading files from a landing folder into a table. All input files are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY
from annals.plans.loads import RAW_FORMAT, DatedLoad, HistoryLoad, LoadJob, run_load
from annals.queries.loads import incremental_dated_load
from annals.sources.landing import LandingFolder
from annals.sources.schemas import declared_schema
from annals.storage.definitions import TableMismatch, read_folder
from annals.storage.formats import PARQUET, delimited_text
from annals.storage.history import HistoryTable
from annals.storage.publishing import TransactionalTable, Writer
from tests.awkward_lake import write_edge_case_lake, write_table
from tests.support import (
    OPEN,
    Stop,
    list_data_files,
    day,
    drop_catalog_entry,
    write_text_files,
    local_path,
    collect_rows,
    stop,
)

MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
HEADER = "id|city|flag\n"


@pytest.fixture
def job(workspace) -> LoadJob:
    return LoadJob(
        flag_exists=True,
        header_exists=True,
        primary_key="ID",
        schema_name="Id:long,City:string,Flag:string",
        source_location=str(workspace.landing),
        target_db=workspace.database,
        target_table="target",
        destination=str(workspace.folder / "target"),
        process="d",
    )


@pytest.fixture
def load(spark, workspace):
    """Return a helper that writes files to the landing folder and runs a load job."""

    def run(job: LoadJob, run_date: str, files: dict[str, str], **options):
        write_text_files(
            workspace.landing,
            {name: HEADER * job.header_exists + text for name, text in files.items()},
        )
        return run_load(spark, job, declared_schema, run_date, **options)

    return run


def test_history_load_publishes_rows_quarantines_rejects_and_archives_files(
    spark, workspace, job, load
):
    load(job, MONDAY, {"a": "1|Oslo|i\n2|Rome|i\n3|Bern|i"})
    result = load(job, TUESDAY, {"a": "1|Kyiv|u\nx|Riga|i", "b": "2||d"})
    assert (result.outcome, result.records) == ("loaded", 3)
    assert result.table.read().columns == ["id", "city", "start_date__", "end_date__"]
    closed_rows = [(1, "Oslo", MONDAY, TUESDAY), (2, "Rome", MONDAY, TUESDAY)]
    assert collect_rows(result.table.read()) == Counter(
        [*closed_rows, (1, "Kyiv", TUESDAY, OPEN), (3, "Bern", MONDAY, OPEN)]
    )
    assert result.table.partition_values() == [TUESDAY, OPEN]
    assert not list_data_files(result.table.bookkeeping)
    rejects_df = spark.table(f"{job.target}__rejects").drop("batch")
    assert collect_rows(rejects_df) == {
        ("a", "x|Riga|i", "unreadable_cell", "id", day(TUESDAY)): 1
    }
    assert workspace.landing.names() == ["processed"]
    assert [
        batch.folder.names() for batch in LandingFolder(workspace.landing).processed()
    ] == [["a"], ["a", "b"]]


@pytest.mark.parametrize(
    ("city", "shuffled"),
    [("Kyiv", False), ("Kyiv" * 500, True)],
    ids=["small", "large"],
)
def test_open_rows_are_shuffled_only_for_large_feed(
    job, load, configure, monkeypatch, city, shuffled
):
    load(job, MONDAY, {"a": "1|Oslo|i\n2|Rome|i"})
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_CONF_KEY, 1_000)
    plans, original_stage = [], Writer.stage

    def stage_spy(writer, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(writer, df, *args)

    monkeypatch.setattr(Writer, "stage", stage_spy)
    table = load(job, TUESDAY, {"a": f"1|{city}|u\n2|Rome|u"}).table
    assert ["SortMergeJoin" in plan for plan in plans] == [shuffled]
    expected = [
        (1, "Oslo", MONDAY, TUESDAY),
        (1, city, TUESDAY, OPEN),
        (2, "Rome", MONDAY, OPEN),
    ]
    assert collect_rows(table.read()) == Counter(expected)


@pytest.mark.parametrize("process", "dfi")
def test_run_without_new_files_leaves_table_unchanged(workspace, job, load, process):
    job = replace(job, process=process)
    table = load(job, MONDAY, {"a": "1|Oslo|i"}).table
    files_before = list_data_files(table.location)
    assert load(job, TUESDAY, {}).records == 0
    assert (
        load(
            replace(job, source_location=str(workspace.folder / "gone")), TUESDAY, {}
        ).outcome
        == "no_source"
    )
    assert list_data_files(table.location) == files_before


@pytest.mark.parametrize(
    ("change", "outcome"),
    [
        ({"schema_name": "id:decimal", "process": "x"}, "unsupported_type"),
        ({"process": "D"}, "unknown_process"),
        ({"schema_name": "id:long,flag:string,start_date__:date"}, "reserved_name"),
        ({"schema_name": "id:long,File_Name:string", "process": "i"}, "reserved_name"),
    ],
)
def test_invalid_job_writes_nothing(spark, workspace, job, load, change, outcome):
    assert load(replace(job, **change), MONDAY, {"a": "1|Oslo|i"}).outcome == outcome
    assert workspace.landing.names() == ["a"]
    assert (
        not spark.catalog.tableExists(job.target)
        and not (workspace.folder / "target").exists()
    )


def test_rejects_primary_key_missing_from_schema(job, load):
    with pytest.raises(ValueError, match="no column 'code'"):
        load(replace(job, primary_key="id,code"), MONDAY, {"a": ""})


def test_primary_key_delete_flag_and_separator_are_configurable(job, load):
    job = replace(
        job,
        header_exists=False,
        primary_key="id, city",
        value_separator=";",
        delete_flag="gone",
    )
    load(job, MONDAY, {"a": "1;Oslo;d\n1;Rome;"})
    table = load(job, TUESDAY, {"a": "1;Oslo;gone"}).table
    assert set(collect_rows(table.read())) == {
        (1, "Oslo", MONDAY, TUESDAY),
        (1, "Rome", MONDAY, OPEN),
    }


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (HistoryLoad, "take"),
        (HistoryTable, "apply"),
        (Writer, "publish"),
        (TransactionalTable, "_receipt"),
        (LandingFolder, "_archive"),
    ],
)
def test_interrupted_load_resumes_with_original_run_date(
    spark, workspace, job, load, monkeypatch, owner, step
):
    load(job, MONDAY, {"a": "1|Oslo|i"})
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(owner, step, stop)
        load(job, TUESDAY, {"a": "1|Rome|u\nbroken"})
    assert len(LandingFolder(workspace.landing).processed()) == 1

    table = load(job, WEDNESDAY, {"a": "1|Bern|u"}).table
    expected = [
        (1, "Oslo", MONDAY, TUESDAY),
        (1, "Rome", TUESDAY, WEDNESDAY),
        (1, "Bern", WEDNESDAY, OPEN),
    ]
    assert collect_rows(table.read()) == Counter(expected)
    assert spark.table(f"{job.target}__rejects").count() == 1


@pytest.mark.parametrize("process", "dfi")
def test_schema_evolution_adds_new_column(job, load, process):
    job = replace(job, process=process)
    load(job, MONDAY, {"a": "1|Oslo|i"})
    table = load(
        replace(job, schema_name=f"{job.schema_name},tier:string"),
        TUESDAY,
        {"a": "2|Rome|i|gold"},
    ).table
    existing_tiers = {} if process == "f" else {1: None}
    assert dict(table.read().select("id", "tier").collect()) == {
        **existing_tiers,
        2: "gold",
    }


@pytest.mark.parametrize(
    "stored_as", [PARQUET, delimited_text("|")], ids=["parquet", "text"]
)
@pytest.mark.parametrize("process", "di")
def test_schema_change_after_restart_preserves_stored_values(
    workspace, job, load, process, stored_as
):
    job = replace(
        job,
        process=process,
        flag_exists=False,
        schema_name="id:long,city:string,tier:string",
    )
    table = load(job, MONDAY, {"a": "1|Oslo|gold"}, file_format=stored_as).table
    expected = {1: ("Oslo", "gold")}

    def try_load(schema: str, line: str, rejected_column: str | None) -> bool:
        drop_catalog_entry(table)
        try:
            load(
                replace(job, schema_name=schema),
                TUESDAY,
                {} if rejected_column else {line[0]: line},
            )
        except TableMismatch as error:
            assert repr(rejected_column) in str(error)
            return False
        assert rejected_column is None
        return True

    if try_load(
        "id:int,TIER:string,city:string", "2|silver|Rome", rejected_column=None
    ):
        expected[2] = ("Rome", "silver")
    if try_load(
        "id:long,city:string",
        "3|Bern",
        rejected_column="tier" if process == "d" else None,
    ):
        expected[3] = ("Bern", None)
    try_load("id:long,city:string,tier:int", "4|Riga|1", rejected_column="tier")
    if try_load(
        "id:long,zone:int,city:string,tier:string",
        "5|7|Kyiv|tin",
        "zone" if stored_as.is_text else None,
    ):
        expected[5] = ("Kyiv", "tin")
    assert {
        row.id: (row.city, row.tier) for row in read_folder(table.location).collect()
    } == expected


def test_rejects_external_files_with_incompatible_schema_format_or_layout(
    spark, workspace, job, load
):
    external_df = spark.sql(
        f"SELECT 1L AS id, 'gold' AS tier, '{MONDAY}' AS start_date__, '{OPEN}' AS end_date__"
    )
    external_df.write.partitionBy("end_date__").parquet(job.destination)
    with pytest.raises(TableMismatch, match="'tier'"):
        load(job, TUESDAY, {"a": "2|Rome|i"})
    text_job = replace(job, target_table="text", destination=f"{job.destination}_text")
    external_df.write.partitionBy("end_date__").csv(text_job.destination)
    with pytest.raises(TableMismatch, match="is not Parquet"):
        load(text_job, TUESDAY, {})
    with pytest.raises(TableMismatch, match="does not belong"):
        load(replace(text_job, process="f"), TUESDAY, {})
    assert workspace.landing.names() == ["a"]


def test_out_of_order_run_date_leaves_files_pending(job, load):
    load(job, TUESDAY, {"a": "1|Oslo|i"})
    with pytest.raises(TableMismatch, match="has a run of"):
        load(job, MONDAY, {"a": "1|Rome|u"})
    assert load(job, WEDNESDAY, {}).table.partition_values() == [WEDNESDAY, OPEN]


def test_history_table_supports_delimited_text_format(job, load):
    load(job, MONDAY, {"a": '1|"Oslo|East"|i'}, file_format=delimited_text("|"))
    table = load(job, TUESDAY, {"a": "1||u"}).table
    with table.writer():
        table.vacuum()
    root = local_path(table.location)
    actual = {
        (file.parent.name, line)
        for file in root.rglob("part-*")
        for line in file.read_text().splitlines()
    }
    assert actual == {
        (f"end_date__={TUESDAY}", f'1|"Oslo|East"|{MONDAY}'),
        (f"end_date__={OPEN}", f"1||{TUESDAY}"),
    }
    with pytest.raises(ValueError, match="cannot gain 'tier'"):
        load(
            replace(job, schema_name=f"{job.schema_name},tier:string"),
            WEDNESDAY,
            {"a": "1||u|gold"},
        )


def test_loads_into_externally_written_text_history(workspace, job, load):
    write_text_files(
        workspace.folder / "target/end_date__=2021-01-01",
        {"old.csv": "1|Bern|2020-01-10\n"},
    )
    write_text_files(
        workspace.folder / f"target/end_date__={OPEN}",
        {"old.csv": "1|Oslo|2021-01-01\n"},
    )
    table = load(job, MONDAY, {"a": "1|Rome|u"}, file_format=delimited_text("|")).table
    expected = [
        (1, "Bern", "2020-01-10", "2021-01-01"),
        (1, "Oslo", "2021-01-01", MONDAY),
        (1, "Rome", MONDAY, OPEN),
    ]
    assert collect_rows(table.read()) == Counter(expected)


def test_full_refresh_overwrites_table_even_with_empty_input(job, load):
    job = replace(job, process="f")
    load(job, MONDAY, {"a": "1|Oslo|i"})
    table = load(job, TUESDAY, {"b": "2|Rome|d\nx|Bern"}).table
    assert collect_rows(table.read()) == Counter(
        [(2, "Rome", "d"), (None, "Bern", None)]
    )
    assert load(job, WEDNESDAY, {"c": ""}).table.read().isEmpty()


def test_failed_full_refresh_preserves_table_and_batch_can_be_quarantined(
    spark, workspace, job, load
):
    job = replace(job, process="f")
    landing = LandingFolder(workspace.landing)
    load(job, MONDAY, {"a": "1|Oslo|i"})
    for run_date, files in [
        (TUESDAY, {"b.gz": "deliberately corrupted for the test"}),
        (WEDNESDAY, {"c": "3|Bern|i"}),
    ]:
        with pytest.raises(Py4JJavaError):
            load(job, run_date, files)
        assert collect_rows(spark.table(job.target)) == {(1, "Oslo", "i"): 1}

    (failed_batch,) = landing.set_aside()
    assert (
        failed_batch.folder.names() == ["b.gz"]
        and "not a gzip file" in failed_batch.reason()
    )
    assert collect_rows(load(job, WEDNESDAY, {}).table.read()) == {(3, "Bern", "i"): 1}


def test_redelivered_file_replaces_only_rows_with_same_file_name_and_load_date(
    job, load
):
    job = replace(job, process="i")
    monday_files = list_data_files(load(job, MONDAY, {"a": "1|Oslo|i"}).table.location)
    load(
        job,
        TUESDAY,
        {"a": "2|Oslo|i", "b": "3|Oslo|i", "it's {c} $d=%.txt": "4|Oslo|i"},
    )
    table = load(job, TUESDAY, {"a": "5|Oslo|i", "it's {c} $d=%.txt": ""}).table
    actual = collect_rows(table.read().select("load_date", "file_name", "id"))
    assert actual == Counter(
        [(day(MONDAY), "a", 1), (day(TUESDAY), "a", 5), (day(TUESDAY), "b", 3)]
    )
    assert monday_files < list_data_files(table.location)
    assert all(
        "/load_year=2024/load_month=03/load_day=04/" in name for name in monday_files
    )


def test_incremental_load_partitions_by_day_and_appends_new_files_without_rewrite(
    job, load, monkeypatch
):
    job = replace(job, process="i")
    initial_table = load(
        job, MONDAY, {f"[{i}]*": f"{i}|Oslo|i" for i in range(40)}
    ).table
    files_before = list_data_files(initial_table.location)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(LandingFolder, "_archive", stop)
        load(job, MONDAY, {"late": "40|Rome|i"})
    assert (
        len(files_before) < 20
        and len(list_data_files(initial_table.location) - files_before) == 1
    )

    table = load(job, TUESDAY, {}).table
    assert table.partitions() == [("2024", "03", "04")]
    assert sorted(row.Id for row in table.read().collect()) == list(range(41))


def test_same_day_redeliveries_load_in_order_and_latest_is_kept(
    spark, tmp_path, monkeypatch
):
    write_edge_case_lake(tmp_path, seed=0, size=0)
    write_table(
        tmp_path,
        "payment_lines",
        [(seq, day(MONDAY), "a.txt", 1, f"{seq}|") for seq in (3, 10, 1, 2)],
    )
    loaded_contents = []
    original_take = DatedLoad.take

    def take_spy(loader, batch):
        loaded_contents.append((batch.folder / "a.txt").read_text())
        return original_take(loader, batch)

    monkeypatch.setattr(DatedLoad, "take", take_spy)
    assert [
        row.payment_id for row in incremental_dated_load(spark, str(tmp_path)).collect()
    ] == [10]
    assert loaded_contents == ["1|\n", "2|\n", "3|\n", "10|\n"]


def test_incremental_load_preserves_existing_raw_date_folder_layout(
    spark, workspace, job, load
):
    job = replace(job, process="i")
    root = workspace.folder / "target"
    write_text_files(root, {"2024/03/04/a": f"{HEADER}1|Oslo|i\r\n"})
    load(job, TUESDAY, {"a": "2|Rome|i", "b": "3|Bern|i"})
    result = load(job, TUESDAY, {"a": "4|Kyiv|i"})
    files = {
        str(file.relative_to(local_path(root))): file.read_bytes()
        for file in local_path(root).glob("*/*/*/*")
    }
    expected_lines = {
        "2024/03/04/a": "1|Oslo|i\r\n",
        "2024/03/05/a": "4|Kyiv|i",
        "2024/03/05/b": "3|Bern|i",
    }
    assert files == {
        name: f"{HEADER}{line}".encode() for name, line in expected_lines.items()
    }
    ids_by_path_df = result.table.read().select(
        F.concat_ws("/", "folder", "file_name"), "id"
    )
    assert dict(ids_by_path_df.collect()) == {
        name: int(line[0]) for name, line in expected_lines.items()
    }
    records_df = result.table.read().drop("folder", "file_name")
    assert (
        collect_rows(spark.table(job.target))
        == collect_rows(read_folder(root))
        == collect_rows(records_df)
    )
    with pytest.raises(TableMismatch, match="the files of"):
        load(
            replace(job, schema_name="city:string,id:long,flag:string"),
            WEDNESDAY,
            {},
            file_format=RAW_FORMAT,
        )
