"""Quoting and escaping for SQL identifiers and string literals."""

from __future__ import annotations


def quote_name(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a ``table`` or ``database.table`` identifier."""
    return ".".join(map(quote_name, name.split(".")))


def quote_text(value: object) -> str:
    """Return a SQL string literal. Dollar signs are escaped because Spark substitutes ``${...}`` even in quotes."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
