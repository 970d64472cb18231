"""Readers for the lake's input tables, and isolated workspaces for query output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.quoting import quote_name, quote_text
from annals.operators.feeds import FeedLayout, CdcFlags
from annals.sources.registry import SchemaRegistry
from annals.storage.formats import PARQUET, FileFormat
from annals.storage.history import HistoryTable
from annals.storage.locations import Location
from annals.storage.scratch import new_scratch_folder

RUN_DATE = "2024-03-05"
SEPARATOR = "|"

MEMBER_KEY = ("id",)
MEMBER_VALUES = ("name", "age", "address")
MEMBER_FEED = FeedLayout(MEMBER_KEY, MEMBER_VALUES, arrival="seq", flags=CdcFlags())
MEMBER_EXTRACT = FeedLayout(MEMBER_KEY, MEMBER_VALUES, arrival="seq")
MEMBER_HEADER = "id|name|age|address|flag"
PAYMENT_KEY = ("payment_id", "leg")

# A file overwrites earlier files with the same delivery date and name.
FILE_KEY = ("drop_date", "file_name")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(data_dir, name))


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry(read_table(spark, data_dir, "schema_versions"))


def read_latest_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest full extract. Its date is collected first to enable predicate pushdown."""
    extracts = read_table(spark, data_dir, "member_extracts")
    return extracts.filter(
        F.col("extract_date") == extracts.agg(F.max("extract_date")).first()[0]
    )


class Workspace:
    """A new folder in the shared scratch space and a new database that isolate one query execution."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_scratch_folder(spark, label)
        self.landing = self.folder / "landing"
        self.database = self.create_database(self.folder.name)

    def create_database(self, name: str) -> str:
        """Create a database in this workspace if it does not already exist, and return its name."""
        location = quote_text(self.folder / "databases" / name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {location}"
        )
        return name

    def place(self, table: str) -> tuple[SparkSession, str, Location]:
        """Return a table's session, qualified name and location, the first arguments of every table class."""
        return self.spark, f"{self.database}.{table}", self.folder / table

    def register_input(self, data_dir: str, name: str) -> str:
        """Register an input as an external table in the catalog and return its qualified name."""
        location = Location(self.spark, _table_path(data_dir, name)).qualified()
        self.spark.catalog.createTable(
            f"{self.database}.{name}", str(location), "parquet"
        )
        return f"{self.database}.{name}"

    def stored_history(
        self, data_dir: str, file_format: FileFormat = PARQUET
    ) -> HistoryTable:
        """Copy the member history into a partitioned table that jobs can modify."""
        history = HistoryTable(*self.place("member_history"), MEMBER_KEY, file_format)
        history.append(read_table(self.spark, data_dir, "member_history"))
        return history


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
