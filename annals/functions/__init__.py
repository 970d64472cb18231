"""Column expressions: dates, version intervals, delimited text, Avro types and quoting."""
