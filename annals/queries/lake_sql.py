"""Building blocks for the DuckDB reference SQL that defines each query's expected result.

The SQL implements the rules directly, with sequential runs and pairwise comparisons, and is not meant
to scale. This keeps it independent of the operators it validates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

OPEN_END_DATE = "'9999-12-31'"
MEMBER_COLUMNS = ("name", "age", "address")
VALUES_DESC_ORDER = "name DESC NULLS LAST, age DESC NULLS LAST, address DESC NULLS LAST"
VERSION_DESC_ORDER = f"start_date__ DESC, end_date__ DESC, {VALUES_DESC_ORDER}"

MEMBER_FIELDS = {
    "id": "BIGINT",
    "name": "VARCHAR",
    "age": "INTEGER",
    "address": "VARCHAR",
    "flag": "VARCHAR",
}
PAYMENT_FIELDS = {
    "payment_id": "BIGINT",
    "member_id": "BIGINT",
    "paid_at": "TIMESTAMP",
    "value_date": "DATE",
    "amount": "DOUBLE",
    "fee_rate": "FLOAT",
    "units": "INTEGER",
    "settled": "BOOLEAN",
    "channel": "VARCHAR",
}

_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "INTEGER": r"[+-]?\d+",
    "DOUBLE": r"[+-]?\d+(\.\d+)?",
    "FLOAT": r"[+-]?\d+(\.\d+)?",
    "BOOLEAN": "(?i)true|false",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    "VARCHAR": "(?s).*",
}


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    return f"CAST({utc(timestamp)} AS DATE)"


def null_safe_equals(
    left: str, right: str, columns: Sequence[str] = MEMBER_COLUMNS
) -> str:
    return (
        "("
        + " AND ".join(
            f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in columns
        )
        + ")"
    )


def versions_as_of(keys_sql: str) -> str:
    """Build a point-in-time lookup of the effective version, if any, for each (``id``, ``day``) in ``keys_sql``."""
    return f"""
        SELECT p.day, h.* FROM (SELECT DISTINCT id, day FROM ({keys_sql})) p
        JOIN member_history h ON h.id = p.id AND h.start_date__::DATE <= p.day AND p.day < h.end_date__::DATE
        QUALIFY row_number() OVER (PARTITION BY p.id, p.day ORDER BY {VERSION_DESC_ORDER}) = 1"""


def latest_records(
    table: str, delivery_expr: str, deleted: str = "flag IS NOT DISTINCT FROM 'd'"
) -> str:
    """Build SQL that selects the record with the highest ``seq`` per id and delivery.

    Null ids are retained so that a delivery containing only null ids is still represented.
    """
    return f"""
        SELECT *, {delivery_expr} AS delivery, {deleted} AS deleted FROM {table}
        QUALIFY row_number() OVER (PARTITION BY id, delivery ORDER BY seq DESC) = 1"""


def history_after_each_run(
    changes_sql: str,
    history: str = "FROM member_history",
    run_date: str = "delivery::VARCHAR",
    key: str = "id",
    values: Sequence[str] = MEMBER_COLUMNS,
    close_missing: bool = False,
) -> str:
    """Build a WITH clause defining ``runs``, ``changes`` and ``states`` (the history after each ``step``).

    A sentinel row with null dates prevents an empty history from ending the recursion.
    """
    columns = [key, *values]
    close_missing_expr = f"s.{key} IS NOT NULL" if close_missing else "false"
    return f"""
    WITH RECURSIVE delivered AS ({changes_sql}),
    runs AS (
        SELECT row_number() OVER (ORDER BY delivery) AS step, delivery, {run_date} AS run_date
        FROM (SELECT DISTINCT delivery FROM delivered)),
    changes AS (SELECT * FROM delivered JOIN runs USING (delivery) WHERE {key} IS NOT NULL),
    carried AS (
        SELECT 0::BIGINT AS step, {", ".join(columns)}, start_date__, end_date__
        FROM (({history}) UNION ALL BY NAME SELECT NULL::VARCHAR AS start_date__, NULL::VARCHAR AS end_date__)
        UNION ALL (
            SELECT r.step, {", ".join(f"s.{name}" for name in columns)}, s.start_date__,
                CASE WHEN s.end_date__ = {OPEN_END_DATE} AND
                    CASE WHEN c.{key} IS NULL THEN {close_missing_expr} ELSE c.deleted OR NOT {null_safe_equals("s", "c", values)} END
                THEN r.run_date ELSE s.end_date__ END
            FROM carried s JOIN runs r ON r.step = s.step + 1
            LEFT JOIN changes c ON c.step = r.step AND c.{key} = s.{key}
            UNION ALL
            SELECT c.step, {", ".join(f"c.{name}" for name in columns)}, c.run_date, {OPEN_END_DATE}
            FROM changes c
            WHERE c.step = (SELECT max(step) + 1 FROM carried) AND NOT c.deleted AND NOT EXISTS (
                FROM carried s WHERE s.{key} = c.{key} AND s.end_date__ = {OPEN_END_DATE} AND {null_safe_equals("s", "c", values)}))),
    states AS (FROM carried WHERE end_date__ IS NOT NULL)"""


FINAL_STATE = (
    " SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM runs)"
)


def split_line(separator: str) -> str:
    """Build an expression that splits a delimited line into a list of fields."""
    fields = f"""regexp_extract_all(line || '{separator}', '("[^"]*"|[^{separator}]*)[{separator}]', 1)"""
    return f"""list_transform({fields}, lambda f: nullif(regexp_replace(f, '^"(.*)"$', '\\1'), ''))"""


def parse_field(field_expr: str, sql_type: str) -> str:
    """Build an expression that casts a field to ``sql_type``, yielding null if it cannot be parsed."""
    return f"if(regexp_full_match({field_expr}, '{_TYPE_PATTERNS[sql_type]}'), TRY_CAST({field_expr} AS {sql_type}), NULL)"


def parse_lines(
    table: str, fields: Mapping[str, str], header: bool, separator: str = "|"
) -> str:
    """Build SQL that parses lines into typed ``fields``, ``field_count``, ``bad_columns`` and ``sound`` (validity)."""
    field_exprs = {
        name: f"cells[{position}]" for position, name in enumerate(fields, start=1)
    }
    typed_columns = ", ".join(
        f"{parse_field(field_exprs[name], sql_type)} AS {name}"
        for name, sql_type in fields.items()
    )
    invalid_columns = ", ".join(
        f"if({field_exprs[name]} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in fields
    )
    return f"""
        SELECT *, len(cells) AS field_count, concat_ws(',', {invalid_columns}) AS bad_columns,
            field_count = {len(fields)} AND bad_columns = '' AS sound
        FROM (SELECT *, {typed_columns} FROM (
            SELECT *, {split_line(separator)} AS cells FROM {table}
            WHERE trim(line, ' ') <> '' AND line_no > {int(header)}))"""


WHOLE_FEED = latest_records("member_feed", "DATE '2024-03-05'")
DAILY_FEED = latest_records("member_feed", "feed_date")
DAILY_EXTRACTS = latest_records("member_extracts", "extract_date", deleted="false")
LATEST_EXTRACT = f"FROM ({DAILY_EXTRACTS}) WHERE delivery = (SELECT max(extract_date) FROM member_extracts)"
OPEN_ROWS = f"FROM member_history WHERE end_date__ = {OPEN_END_DATE} AND id IS NOT NULL"
HISTORY_AS_TEXT = "SELECT * REPLACE (nullif(name, '') AS name, nullif(address, '') AS address) FROM member_history"
PAYMENTS = f"SELECT * REPLACE ({utc('paid_at')} AS paid_at) FROM payments"
MEMBER_RECORDS = parse_lines("member_lines", MEMBER_FIELDS, header=True)
PAYMENT_RECORDS = parse_lines("payment_lines", PAYMENT_FIELDS, header=False)

LOADABLE_TYPES = (
    "('string', 'int', 'long', 'boolean', 'double', 'float', 'date', 'timestamp')"
)

# WITH clause defining the fields of every parseable schema version and of each schema's latest version.
SCHEMA_FIELDS = """
    WITH RECURSIVE texts AS (
        SELECT schema_name, version_no, CASE WHEN json_valid(response) THEN response END ->> 'schemaText' AS text
        FROM schema_versions),
    records AS (SELECT *, json_extract(CASE WHEN json_valid(text) THEN text END, '$.fields[*]') AS list FROM texts),
    unwrapped AS (
        SELECT schema_name, version_no, position::INTEGER AS position, field ->> 'name' AS field_name,
            field -> 'type' AS declared
        FROM (SELECT *, unnest(list) AS field, generate_subscripts(list, 1) AS position FROM records)
        UNION ALL
        SELECT schema_name, version_no, position, field_name,
            CASE WHEN json_type(declared) = 'OBJECT' THEN coalesce(declared -> 'logicalType', declared -> 'type')
            ELSE list_filter(json_extract(declared, '$[*]'), lambda b: lower(b::VARCHAR) <> '"null"')[1] END
        FROM unwrapped WHERE json_type(declared) IN ('OBJECT', 'ARRAY')),
    fields AS (
        SELECT * EXCLUDE (declared),
            regexp_replace(lower(declared ->> '$'), '^timestamp-millis$', 'timestamp') AS field_type
        FROM unwrapped WHERE json_type(declared) = 'VARCHAR'),
    latest AS (
        FROM (SELECT schema_name, max(version_no) AS version_no FROM schema_versions GROUP BY ALL)
        LEFT JOIN fields USING (schema_name, version_no))"""
