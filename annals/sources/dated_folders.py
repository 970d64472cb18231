"""Tables partitioned into ``yyyy/MM/dd`` folders, with the date stored only in the path."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.sources.delimited import relative_file_path
from annals.sources.landing import move_all
from annals.storage.locations import Location, TempLocation

FOLDER = "folder"


def append_to_dated_folders(df: DataFrame, date_col: str, root: Location) -> None:
    """Append ``df`` as Parquet files, partitioned by ``date_col``, which must not be null.

    Spark only writes Hive-style ``column=value`` partitions, so all dates are staged in that layout by a
    single job and the files are then renamed into place.
    """
    staging = TempLocation(root.spark, root / f"_staging-{uuid.uuid4().hex}")
    try:
        df.hint("rebalance", date_col).write.partitionBy(date_col).parquet(str(staging))
        partitions = {
            dt.date.fromisoformat(value): folder
            for value, folder in staging.partition_folders().items()
        }
        for date, source in partitions.items():
            target = root / date.isoformat().replace("-", "/")
            if target.exists():
                move_all((source / name, target / name) for name in source.names())
            else:
                source.move_to(target)
    finally:
        staging.remove()


def read_dated_folders(root: Location, schema: StructType, date_col: str) -> DataFrame:
    """Read all rows under ``root``, deriving the ``folder`` and ``date_col`` columns from the file path."""
    df = root.spark.read.schema(schema).parquet(str(root), recursiveFileLookup=True)
    folder = F.substring_index(relative_file_path(root), "/", 3)
    return df.withColumn(FOLDER, folder).withColumn(
        date_col, F.replace(FOLDER, F.lit("/"), F.lit("-")).cast("date")
    )
