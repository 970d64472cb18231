"""Jobs that split incoming data into a table of valid records and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.feeds import FeedLayout
from annals.operators.lines import LINE, REASON, RECORD, LineParser
from annals.operators.quality import validate_feed
from annals.storage.scratch import checkpoint
from annals.storage.tables import Table


def quarantine_lines(
    lines: DataFrame, parser: LineParser, target: Table, quarantine: Table
) -> None:
    """Parse non-blank lines into ``target``. Invalid lines go to ``quarantine`` unchanged, with a rejection reason."""
    parsed_df = checkpoint(
        parser.parse(lines).withColumn(LINE, F.when(F.isnotnull(REASON), F.col(LINE)))
    )
    metadata_columns = [name for name in lines.columns if name != LINE]
    target.overwrite(
        parsed_df.filter(F.isnull(REASON)).select(*metadata_columns, f"{RECORD}.*")
    )
    quarantine.overwrite(parsed_df.filter(F.isnotnull(REASON)).drop(RECORD))


def quarantine_conflicts(
    feed: DataFrame,
    layout: FeedLayout,
    batch_column: str,
    target: Table,
    quarantine: Table,
) -> None:
    """Write one record per batch and key to ``target``, and records that fail validation to ``quarantine``."""
    accepted_df, rejected_df = validate_feed(feed, layout, batch_column)
    target.overwrite(accepted_df)
    quarantine.overwrite(rejected_df)
