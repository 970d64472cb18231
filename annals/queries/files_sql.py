"""DuckDB reference SQL for the queries in :mod:`annals.queries.files`."""

from annals.queries.lake_sql import (
    HISTORY_AS_TEXT,
    LOADABLE_TYPES,
    MEMBER_FIELDS,
    PAYMENT_RECORDS,
    PAYMENTS,
    SCHEMA_FIELDS,
    split_line,
    parse_field,
    parse_lines,
)

REGISTRY_SCHEMA_RESOLVE = f"""{SCHEMA_FIELDS}
    SELECT schema_name, version_no, coalesce(position, 0) AS position, field_name, field_type,
        CASE WHEN field_type = 'long' THEN 'bigint'
            WHEN field_type IN {LOADABLE_TYPES} THEN field_type END AS column_type
    FROM latest"""

HISTORY_SCHEMA_DERIVE = f"""{SCHEMA_FIELDS},
    entries AS (SELECT *, field_name || ':' || field_type AS entry FROM latest)
    SELECT schema_name,
        CASE WHEN count(position) = 0 THEN 'no_schema'
            WHEN bool_or(field_type NOT IN {LOADABLE_TYPES}) THEN 'unsupported_type'
            WHEN bool_or(lower(field_name) IN ('start_date__', 'end_date__')) THEN 'reserved_name'
            ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN string_agg(entry, ',' ORDER BY position) END AS source_schema,
        CASE WHEN status = 'ok' THEN concat_ws(',',
            lower(string_agg(entry, ',' ORDER BY position) FILTER (lower(field_name) <> 'flag')),
            'start_date__:string,end_date__:string') END AS history_schema
    FROM entries GROUP BY schema_name"""

SCHEMA_VERSION_CHANGES = f"""{SCHEMA_FIELDS},
    steps AS (
        SELECT *, lag(version_no) OVER (PARTITION BY schema_name ORDER BY version_no) AS previous
        FROM (SELECT DISTINCT schema_name, version_no FROM fields) QUALIFY previous IS NOT NULL),
    o AS (
        SELECT s.schema_name, s.version_no, field_name, field_type AS old_type, position AS old_position
        FROM steps s JOIN fields f ON f.schema_name = s.schema_name AND f.version_no = s.previous),
    n AS (
        SELECT schema_name, version_no, field_name, field_type AS new_type, position AS new_position
        FROM steps JOIN fields USING (schema_name, version_no))
    SELECT schema_name, version_no, field_name,
        CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
            WHEN old_type <> new_type THEN 'retyped' WHEN old_position <> new_position THEN 'moved' END AS change,
        old_type, new_type, old_position, new_position
    FROM o FULL JOIN n USING (schema_name, version_no, field_name) WHERE change IS NOT NULL"""


def _inferred_schema_sql(feed_name: str, header: bool) -> str:
    sql_types = {
        "boolean": "BOOLEAN",
        "long": "BIGINT",
        "double": "DOUBLE",
        "date": "DATE",
        "timestamp": "TIMESTAMP",
    }
    parse_counts_sql = ", ".join(
        f"{{kind: '{name}', cells: count({parse_field('cell', sql_type)})}}"
        for name, sql_type in sql_types.items()
    )
    return f"""(
        WITH split AS (
            SELECT {split_line("|")} AS cells FROM {feed_name} WHERE trim(line, ' ') <> '' AND line_no > {header:d}),
        usual AS (
            SELECT unnest(cells) AS cell, generate_subscripts(cells, 1)::INTEGER AS position FROM split
            WHERE len(cells) = (SELECT len(cells) AS n FROM split GROUP BY n ORDER BY count(*) DESC, n DESC LIMIT 1)),
        counted AS (SELECT position, count(cell) AS filled, [{parse_counts_sql}] AS tried FROM usual GROUP BY position),
        headed AS (
            SELECT line FROM {feed_name} WHERE line_no = 1 AND {header} GROUP BY line ORDER BY count(*) DESC, line LIMIT 1)
        SELECT '{feed_name}' AS feed, position,
            coalesce((SELECT {split_line("|")} FROM headed)[position], 'c' || position) AS field_name,
            coalesce(fitting.kind, 'string') AS field_type, filled, coalesce(filled - fitting.cells, 0) AS unreadable
        FROM (SELECT *, list_filter(tried, lambda t: t.cells > 0 AND t.cells * 100 >= filled * 95)[1] AS fitting
            FROM counted))"""


FEED_SCHEMA_DRAFT = f"{_inferred_schema_sql('member_lines', header=True)} UNION ALL {_inferred_schema_sql('payment_lines', header=False)}"

FILE_HEADER_CHECK = f"""
    WITH headers AS (
        SELECT file_id, {list(MEMBER_FIELDS)} AS expected,
            list_transform({split_line("|")}, lambda name: lower(trim(coalesce(name, ''), ' '))) AS found
        FROM member_lines WHERE line_no = 1)
    SELECT file_id,
        CASE WHEN found = expected THEN 'ok' WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
        coalesce(array_to_string(list_filter(expected, lambda name: NOT list_contains(found, name)), ','), '')
            AS missing_columns,
        (SELECT count(*) FROM member_lines WHERE file_id = h.file_id AND line_no > 1 AND trim(line, ' ') <> '')
            AS records
    FROM headers h"""

PAYMENT_LINE_QUARANTINE = f"""
    SELECT file_id, line_no, line,
        CASE WHEN field_count < 9 THEN 'too_few_fields' WHEN field_count > 9 THEN 'too_many_fields'
            ELSE 'unreadable_cell' END AS reason,
        CASE WHEN field_count = 9 THEN bad_columns END AS bad_columns
    FROM ({PAYMENT_RECORDS}) WHERE NOT sound"""

LOAD_CONTROL_TOTALS = f"""
    SELECT l.file_id, l.file_id < max(l.file_id) OVER (PARTITION BY l.drop_date, l.file_name) AS replaced,
        count(*) AS total_lines, count(*) FILTER (sound IS NULL) AS blank_lines,
        count(*) FILTER (sound) AS good_lines, count(*) FILTER (NOT sound) AS bad_lines,
        count(DISTINCT payment_id) FILTER (sound) AS payment_ids, sum(amount) FILTER (sound) AS amount_total
    FROM payment_lines l LEFT JOIN ({PAYMENT_RECORDS}) r USING (file_id, line_no)
    GROUP BY l.file_id, l.drop_date, l.file_name"""

DUPLICATE_FILE_DETECTION = """
    SELECT file_id, len(content) AS total_lines, min(file_id) OVER (PARTITION BY content) AS first_file_id,
        first_file_id <> file_id AS is_duplicate
    FROM (SELECT file_id, list(line ORDER BY line_no) AS content FROM payment_lines GROUP BY file_id)"""

DATED_FOLDER_SCAN = """
    SELECT strftime(load_date, '%Y/%m/%d') AS folder, load_date, count(*) AS row_count,
        count(DISTINCT payment_id) AS payment_ids, min(seq) AS first_seq, max(seq) AS last_seq
    FROM payments GROUP BY load_date"""

HISTORY_DELIMITED_EXPORT = HISTORY_AS_TEXT

TYPED_DELIMITED_EXPORT = f"""
    SELECT * REPLACE (nullif(channel, '') AS channel, nullif(memo, '') AS memo) FROM ({PAYMENTS})"""

_WORDS = parse_lines(
    "word_lines",
    dict.fromkeys(["id", "word", "tag"], "VARCHAR"),
    header=True,
    separator=",",
)

DISTINCT_SORTED_EXPORT = f"""
    SELECT *, row_number() OVER (ORDER BY id NULLS FIRST, word NULLS FIRST, tag NULLS FIRST) AS position
    FROM (SELECT DISTINCT id, word, tag FROM ({_WORDS}))"""
