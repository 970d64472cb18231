"""Restore delivered files from an archive table of their lines (``file_id``, ``line_no``, ``line``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.operators.frames import evaluate_once
from annals.operators.lines import LINE
from annals.sources.landing import PROCESSED, move_all
from annals.storage.locations import Location

LINES_PER_PART = 100_000

# Escape prefix for names that a landing folder would ignore. Percent-encoding never produces it.
_ESCAPE = "~"


@dataclass(frozen=True)
class FileDelivery:
    """A group of restored files to deliver together."""

    label: str
    folder: Location

    def deliver_to(self, landing: Location) -> None:
        """Move the files to ``landing``: single-part files as plain files, multi-part files as folders of parts."""
        landing.make_folder()
        files = [
            (name, folder, folder.names())
            for name, folder in self.folder.partition_folders().items()
        ]
        move_all(
            (folder / parts[0] if len(parts) == 1 else folder, landing / name)
            for name, folder, parts in files
        )


def restore_files(
    lines: DataFrame,
    folder: Location,
    delivery_label: Column,
    file_name: Column,
    header: str | None = None,
    lines_per_part: int = LINES_PER_PART,
) -> list[FileDelivery]:
    """Restore files and return their deliveries, sorted by label. ``file_name`` must be unique within a delivery.

    Each file is written as a folder of part files of bounded length, so large files are written in parallel.
    If line 1 of each file is a header, pass ``header`` to write it at the start of every subsequent part.
    """
    line_no = F.col("line_no")
    first_record_line = 1 if header is None else 2
    record_index = F.greatest(line_no - first_record_line, F.lit(0))
    needs_header = (
        F.lit(header is not None)
        & (record_index > 0)
        & (record_index % lines_per_part == 0)
    )
    output_lines = F.when(needs_header, F.array(F.lit(header), LINE)).otherwise(
        F.array(LINE)
    )
    # Prevent constant folding from removing a sort key below, which would make the writer apply its own sort.
    parts = lines.select(
        evaluate_once(delivery_label.cast("string")).alias("drop"),
        evaluate_once(_landing_name(file_name.cast("string"))).alias("name"),
        F.floor(record_index / lines_per_part).alias("part"),
        line_no,
        F.posexplode(output_lines),
    )
    # Every part of a file except the last is full, so maxRecordsPerFile splits exactly on part boundaries.
    (
        parts.repartition("drop", "name", "part")
        .sortWithinPartitions("drop", "name", "line_no", "pos")
        .select("drop", "name", "col")
        .write.partitionBy("drop", "name")
        .option("maxRecordsPerFile", lines_per_part + first_record_line - 1)
        .text(str(folder))
    )
    return [
        FileDelivery(label, delivery_dir)
        for label, delivery_dir in sorted(folder.partition_folders().items())
    ]


def archived_name(landing_name: Column | str) -> Column:
    """Decode a restored file's landing name to its archive name. Names that need no escaping are unchanged."""
    return F.url_decode(F.ltrim(landing_name, F.lit(_ESCAPE)))


def _landing_name(file_name: Column) -> Column:
    encoded = F.url_encode(file_name)
    needs_escape = encoded.isin("", PROCESSED) | F.left(encoded, F.lit(1)).isin(
        "_", "."
    )
    return F.when(needs_escape, F.concat(F.lit(_ESCAPE), encoded)).otherwise(encoded)
