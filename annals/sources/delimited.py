"""Delimited file readers: raw lines for delivered files, and typed rows for the library's own exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from annals.functions.text import is_blank
from annals.operators.lines import LINE
from annals.operators.lookups import SizedLookup
from annals.operators.ordering import INDEX_BITS
from annals.storage.formats import delimited_text
from annals.storage.locations import Location
from annals.storage.scratch import checkpoint

FILE_NAME = "file_name"

_IN_FIRST_SPLIT = "leading__"
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_lines(folder: Location, header: bool, depth: int = 1) -> DataFrame:
    """Read the ``file_name`` and ``line`` of every record under a folder, splitting large files across tasks.

    A delivery is a file, or a folder of part files, ``depth`` levels below ``folder``; ``file_name`` is its
    relative path. Blank lines are skipped, as is the first line of each physical file when ``header`` is set.
    """
    spark = folder.spark
    if not header:
        return filter_record_lines(scan_lines(spark.read, folder, depth), header)
    total_bytes = folder.size()
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = min(
        _max_split_bytes(spark), max(_MIN_SPLIT_BYTES, total_bytes // parallelism)
    )
    jdf = filter_record_lines(
        scan_lines(create_single_split_session(spark, split_bytes).read, folder, depth),
        header,
    )._jdf
    # The RDD round trip preserves these splits in downstream plans. Coalesce then packs small files into shared tasks.
    lines_df = DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )
    return lines_df.coalesce(max(parallelism, total_bytes // split_bytes + 1))


def create_single_split_session(
    spark: SparkSession, split_bytes: int | None = None
) -> SparkSession:
    """Clone the session with the file open cost equal to the max partition size, so each task reads one split."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(
            f"spark.sql.files.{setting}", split_bytes or _max_split_bytes(spark)
        )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: Location, depth: int
) -> DataFrame:
    """Scan all lines under a folder, as input for :func:`filter_record_lines`."""
    encoded_name = F.replace(
        F.substring_index(relative_file_path(folder), "/", depth),
        F.lit("+"),
        F.lit("%2B"),
    )
    return reader.text(str(folder), recursiveFileLookup=True).select(
        F.url_decode(encoded_name).alias(FILE_NAME),
        F.col("value").alias(LINE),
        (F.col("_metadata.file_block_start") == 0).alias(_IN_FIRST_SPLIT),
    )


def filter_record_lines(scan_df: DataFrame, header: bool) -> DataFrame:
    """Drop blank lines and headers. With ``header``, the scan must use :func:`create_single_split_session`.

    The header is then the first row of the task that reads a file's first split. The CSV reader's header option
    would also drop tab-only records, and would treat the first record as the header if line 1 is empty.
    """
    if header:
        row_index = F.monotonically_increasing_id().bitwiseAND((1 << INDEX_BITS) - 1)
        scan_df = scan_df.withColumn("place__", row_index).filter(
            f"place__ > 0 OR NOT {_IN_FIRST_SPLIT}"
        )
    return scan_df.filter(~is_blank(LINE)).select(FILE_NAME, LINE)


def read_header_names(folder: Location, separator: str) -> list[str]:
    """Read the column names from the header of the files under a folder."""
    return folder.spark.read.csv(
        str(folder), sep=separator, header=True, recursiveFileLookup=True
    ).columns


def relative_file_path(folder: Location) -> Column:
    """Return the percent-encoded path of each row's source file, relative to ``folder``."""
    path = F.col("_metadata.file_path")
    prefix = f"{folder.encoded_path()}/"
    return F.substr(path, F.instr(path, prefix) + len(prefix))


def read_delimited(
    spark: SparkSession,
    folder: str | Location,
    schema: StructType,
    separator: str,
    header: bool,
) -> DataFrame:
    """Read files written by :func:`write_delimited`, failing on any record that does not match the schema."""
    return spark.read.options(**delimited_text(separator, header).options).csv(
        str(folder), schema
    )


def with_file_position(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordering the files by name.

    Each split is read sequentially by one task, so only the per-split row counts need a running sum.
    """
    split = F.col("split__")
    row_id = F.col("place__")
    row_count = F.col("rows__")
    indexed_df = checkpoint(
        scan_df.select(
            "*",
            F.struct("_metadata.file_name", "_metadata.file_block_start").alias(
                "split__"
            ),
            F.monotonically_increasing_id().alias("place__"),
        )
    )
    splits = indexed_df.groupBy(split).agg(
        F.count("*").alias("rows__"), F.max(row_id).alias("last__")
    )
    offsets = splits.select(
        split,
        (F.sum(row_count).over(Window.orderBy(split)) - F.col("last__")).alias(
            "shift__"
        ),
    )
    joined_df = SizedLookup.of(offsets, ["split__"]).join(indexed_df)
    return joined_df.select(
        *scan_df.columns, (row_id + F.col("shift__")).alias(output_col)
    )


def _max_split_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
