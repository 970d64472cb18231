"""Report jobs: a configured group count, the survivor reports, and a distinct sorted export."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from annals.operators import scd2
from annals.operators.counts import group_count, group_count_by_run
from annals.operators.feeds import FeedLayout
from annals.operators.frames import collect_distinct_dates
from annals.operators.lines import RECORD, LineParser
from annals.plans.lineage import LineageLog
from annals.sources.delimited import read_header_names, read_lines
from annals.sources.schemas import build_schema
from annals.storage.exports import write_sorted
from annals.storage.formats import delimited_text
from annals.storage.locations import Location
from annals.storage.tables import Table, read_source

# Maps each survivor report table to its grouping column.
SURVIVOR_REPORTS = {"survival_by_gender": "sex", "survival_by_pclass": "pclass"}

_PROPERTY = re.compile(
    r'^[ \t]*([\w.]+)[ \t]*[=:][ \t]*"?(.*?)"?[ \t\r]*$', re.MULTILINE
)


@dataclass(frozen=True)
class GroupCountConfig:
    """Configuration for a group count over ``table``: a catalog name, or a table path if it contains a slash.

    The side table's name defaults to the source name plus ``_agg``. Without a ``side_table_location``, it is stored
    next to a path-based source, or otherwise in the catalog's default location.
    """

    table: str
    group_column: str
    counted_column: str
    lineage: bool = False
    side_table_location: str | None = None
    side_table_name: str | None = None

    @classmethod
    def from_properties(cls, text: str) -> GroupCountConfig:
        """Parse the properties ``tableName=``, ``groupByColumn=`` and ``aggregateColumn=``, and optionally
        ``enable.lineage=``, ``sideTableLocation=`` and ``sideTableName=``."""
        properties = dict(_PROPERTY.findall(text))
        try:
            required = (
                properties["tableName"],
                properties["groupByColumn"],
                properties["aggregateColumn"],
            )
        except KeyError as missing_key:
            raise ValueError(f"the configuration lacks {missing_key}") from None
        lineage = properties.get("enable.lineage", "").lower() == "true"
        return cls(
            *required,
            lineage,
            properties.get("sideTableLocation"),
            properties.get("sideTableName"),
        )

    def side_table(self, spark: SparkSession) -> Table:
        # An empty field is an empty string, so nulls need a marker. A random one per table avoids clashing with data.
        text_format = delimited_text(",", null_text=f"null-{uuid.uuid4().hex}")
        return Table(spark, *self._place(), file_format=text_format)

    def lineage_table(self, spark: SparkSession) -> Table:
        name, location = self._place()
        return Table(
            spark, f"{name}__lineage", location and f"{location.rstrip('/')}.lineage"
        )

    def _place(self) -> tuple[str, str | None]:
        name = f"{self.table.rstrip('/')}_agg"
        default_location = None
        if "/" in self.table:
            name, default_location = (
                re.sub(r"\W", "_", name.rpartition("/")[2], flags=re.ASCII),
                name,
            )
        return (
            self.side_table_name or name,
            self.side_table_location or default_location,
        )


def append_group_count(
    spark: SparkSession, run_name: str, config: GroupCountConfig
) -> Table:
    """Append the configured group count to ``<table>_agg``, a comma-delimited text table, and return that table."""
    counts = group_count(
        read_source(spark, config.table),
        [config.group_column.lower()],
        config.counted_column.lower(),
    )
    string_df = counts.select(
        *[F.col(name).cast("string").alias(name.lower()) for name in counts.columns]
    )
    side_table = config.side_table(spark)
    lineage = (
        LineageLog(config.lineage_table(spark), run_name) if config.lineage else None
    )
    side_table.create_if_missing(string_df.schema)
    if null_marker := side_table.definition.file_format.options.get("nullValue"):
        string_df = string_df.withColumns(
            {name: _reject_null_marker(null_marker, name) for name in string_df.columns}
        )
    _insert_by_position(string_df, side_table, "append", lineage)
    return side_table


def refresh_survivor_reports(
    spark: SparkSession,
    source_db: str,
    source_table: str,
    report_db: str = "reporting",
    lineage: LineageLog | None = None,
) -> dict[str, Table]:
    """Overwrite the survivor counts by sex and by class, creating any missing report tables.

    ``source_db`` may be the path of the source table's parent folder, in which case the reports are written to its
    ``report_db`` subfolder. Each report counts the non-null values of its grouping column, so the null group has 0.
    """
    is_path = "/" in source_db
    passengers = read_source(
        spark,
        f"{source_db}/{source_table}" if is_path else f"{source_db}.{source_table}",
    )
    tables = {}
    for report_name, group_column in SURVIVOR_REPORTS.items():
        counts = group_count(
            passengers.filter(F.col("survived") == 1), [group_column], group_column
        ).toDF(group_column, "survivors")
        location = f"{source_db}/{report_db}/{report_name}" if is_path else None
        tables[report_name] = Table(spark, f"{report_db}.{report_name}", location)
        tables[report_name].create_if_missing(counts.schema)
        _insert_by_position(counts, tables[report_name], "overwrite", lineage)
    return tables


def record_counts_by_run(
    history: DataFrame,
    feed: DataFrame,
    layout: FeedLayout,
    date_column: str,
    group_column: str,
    counted_column: str,
    report: Table,
) -> None:
    """Write the group count of the open rows after each feed date to a report partitioned by ``run_date``.

    Rerunning a date overwrites that date's counts.
    """
    outcomes = scd2.compute_replay_outcomes(
        history, layout.daily_changes(feed, date_column), layout.keys
    )
    run_dates = collect_distinct_dates(feed, date_column)
    report.replace(
        report.clustered(
            group_count_by_run(outcomes, group_column, counted_column, run_dates)
        ),
        list(zip(run_dates)),
    )


def export_distinct_sorted(
    source: Location,
    output: Location,
    sort_column: str = "id",
    columns: list[str] | None = None,
) -> None:
    """Overwrite ``output`` with the distinct rows of comma-separated files, sorted by a column as strings.

    The files must have a header, which supplies the column names unless ``columns`` is given.
    """
    if output.contains(source) or source.contains(output):
        raise ValueError(
            f"the output {output} and the source {source} must not overlap"
        )
    column_names = columns or read_header_names(source, ",")
    positional_schema = build_schema(
        (f"field_{index}", "string") for index in range(len(column_names))
    )
    records = (
        LineParser(positional_schema, ",")
        .parse(read_lines(source, header=True))
        .select(f"{RECORD}.*")
    )
    write_sorted(records.distinct().toDF(*column_names), [sort_column], output)


def _reject_null_marker(null_marker: str, column_name: str) -> Column:
    error_expr = F.raise_error(
        f"{null_marker} stands for null in the side table, and cannot be stored as a value"
    )
    return F.when(F.col(column_name) == null_marker, error_expr).otherwise(
        F.col(column_name)
    )


def _insert_by_position(
    df: DataFrame, table: Table, mode: str, lineage: LineageLog | None
) -> None:
    """Insert by column position, since an externally created report table may use different column names."""
    df = df.toDF(*table.read().columns)
    observation = Observation()
    table.insert(
        df.observe(observation, F.count("*").alias("rows")),
        overwrite=mode == "overwrite",
    )
    if lineage:
        lineage.record(df, table.name, mode, observation.get["rows"])
