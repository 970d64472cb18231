"""File formats for table storage, with their read and write options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source name and the options used for both reads and writes."""

    source: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_text(self) -> bool:
        """Whether this is delimited text, which stores no column names and is read by position."""
        return self.source == "csv"

    @property
    def write_options(self) -> dict[str, str]:
        """Additional options that apply only to writes.

        Readers strip a byte order mark (BOM) at the start of a file. The writer quotes a first field that starts
        with the comment character, so using the BOM as that character preserves a value that starts with one.
        """
        return (
            {"comment": "\ufeff"}
            if self.is_text and "comment" not in self.options
            else {}
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source).options(
            **self.options, **self.write_options
        )


PARQUET = FileFormat("parquet")

# Multiline CSV files are not splittable, so cap the number of records per file.
_RECORDS_PER_TEXT_FILE = 1_000_000


def delimited_text(
    separator: str, header: bool = False, null_text: str = ""
) -> FileFormat:
    """Return a CSV format that round-trips strings, numbers, dates and timestamps losslessly.

    The only exception is the empty string, which is read back as null unless ``null_text`` is non-empty.
    Reads fail fast on malformed rows, so a rewrite never silently replaces their values with nulls.
    """
    options = {
        "sep": separator,
        "header": str(header).lower(),
        "nullValue": null_text,
        "escape": '"',
        "multiLine": "true",
        "maxRecordsPerFile": str(_RECORDS_PER_TEXT_FILE),
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
        "mode": "FAILFAST",
    }
    return FileFormat("csv", options)
