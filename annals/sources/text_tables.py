"""Read a legacy ``STORED AS TEXTFILE`` table using only its DDL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from annals.operators.frames import evaluate_once

_QUOTED = r"'((?:[^'\\]|\\.)*)'"
_COLUMNS = r"\(((?:[^()']|'[^']*'|\([^()]*\))*)\)"
_PROPERTY = r"'\s*=\s*"


@dataclass(frozen=True)
class TextTable:
    """A text table delimited by ``separator``, with no quoting or escaping. ``null_text`` is the null marker."""

    columns: StructType
    partition_by: StructType
    separator: str
    null_text: str
    location: str

    @classmethod
    def from_definition(cls, ddl: str) -> TextTable:
        """Parse a ``CREATE TABLE`` statement, either handwritten or generated by ``SHOW CREATE TABLE``."""

        def extract_clause(pattern: str, default: str | None = None) -> str:
            match = re.search(pattern, ddl, re.IGNORECASE)
            if not match and default is None:
                raise ValueError(
                    "a text table's definition lists columns and has STORED AS TEXTFILE and a LOCATION"
                )
            return match[1] if match else default

        def extract_literal(prefix: str, default: str | None = None) -> str:
            return (
                extract_clause(prefix + _QUOTED, default)
                .encode("latin-1", "backslashreplace")
                .decode("unicode_escape")
            )

        extract_clause(r"(STORED\s+AS\s+TEXTFILE|TextInputFormat)")
        if unsupported := extract_clause(
            r"(ESCAPED\s+BY|escape\.delim|skip\.(?:header|footer)|OpenCSV|JsonSerDe|RegexSerDe)",
            "",
        ):
            raise ValueError(f"a table with {unsupported} is not plain text")
        return cls(
            StructType.fromDDL(extract_clause(rf"TABLE\s[^(]*{_COLUMNS}")),
            StructType.fromDDL(
                extract_clause(rf"PARTITIONED\s+BY\s*{_COLUMNS}", "struct<>")
            ),
            extract_literal(
                rf"(?:FIELDS\s+TERMINATED\s+BY\s*|field\.delim{_PROPERTY})", r"\001"
            ),
            extract_literal(
                rf"(?:NULL\s+DEFINED\s+AS\s*|serialization\.null\.format{_PROPERTY})",
                r"\\N",
            ),
            extract_literal(r"\bLOCATION\s*"),
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read the raw lines into a ``value`` column, along with the partition columns."""
        schema = StructType([StructField("value", StringType()), *self.partition_by])
        lines_df = spark.read.schema(schema).text(self.location)
        return lines_df if lines_df.inputFiles() else lines_df.limit(0)

    def read(self, spark: SparkSession) -> DataFrame:
        """Parse the lines into typed rows. Reading fails on a wrong field count or a value that cannot be cast."""
        raw_values = F.split("value", f"\\Q{self.separator}\\E")
        field_count_error = F.raise_error(
            F.concat(F.lit(f"not {len(self.columns)} fields: "), "value")
        )
        validated = F.when(
            F.size("cells__") == len(self.columns), F.col("cells__")
        ).otherwise(field_count_error)
        split_df = self.lines(spark).withColumn("cells__", evaluate_once(raw_values))
        typed_columns = [
            self._value(validated[index], field)
            for index, field in enumerate(self.columns)
        ]
        return split_df.select(*typed_columns, *self.partition_by.names)

    def _value(self, raw: Column, field: StructField) -> Column:
        cast_error = F.raise_error(F.concat(F.lit(f"{field.name} cannot hold "), raw))
        return F.when(
            raw != self.null_text, F.coalesce(raw.try_cast(field.dataType), cast_error)
        ).alias(field.name)
