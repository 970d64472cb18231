"""DuckDB reference SQL for the expected results of :mod:`annals.queries.loads`."""

from annals.queries.lake_sql import (
    DAILY_FEED,
    FINAL_STATE,
    HISTORY_AS_TEXT,
    LATEST_EXTRACT,
    LOADABLE_TYPES,
    MEMBER_FIELDS,
    MEMBER_RECORDS,
    OPEN_END_DATE,
    PAYMENT_FIELDS,
    PAYMENT_RECORDS,
    SCHEMA_FIELDS,
    WHOLE_FEED,
    history_after_each_run,
    parse_lines,
)
from annals.queries.reports_sql import SURVIVOR_REPORTS

_UNREPLACED_PAYMENTS = f"""
    FROM ({PAYMENT_RECORDS})
    WHERE file_id IN (SELECT max(file_id) FROM payment_lines GROUP BY drop_date, file_name)"""


def _conflict_free_records(records_sql: str, columns: list[str], deleted: str) -> str:
    """Build SQL that selects valid, deduplicated records whose key (the first column) is unique in its delivery."""
    return f"""
        SELECT *, {deleted} AS deleted
        FROM (SELECT DISTINCT drop_date AS delivery, {", ".join(columns)} FROM ({records_sql}) WHERE sound)
        QUALIFY count(*) OVER (PARTITION BY delivery, {columns[0]}) = 1"""


def _job_records(source: str, fields: dict[str, str]) -> str:
    """Build SQL for the records each job reads from ``source``, as maps from column name to parsed value."""
    map_entries = ", ".join(f"'{name}': {name}::VARCHAR" for name in fields)
    return f"""
        SELECT job_id, sound, MAP {{{map_entries}}} AS record, record[lower(primary_key)] AS record_key,
            flag_exists AND record[lower(flag_column)] IS NOT DISTINCT FROM delete_flag AS deleted
        FROM load_jobs JOIN ({parse_lines(source, fields, header=False)}) ON line_no > header_exists::INTEGER
        WHERE source_location = '{source}'"""


_MEMBER_CHANGES = _conflict_free_records(
    MEMBER_RECORDS, list(MEMBER_FIELDS), "flag IS NOT DISTINCT FROM 'd'"
)

DELTA_LOAD_FLAGGED_FILES = history_after_each_run(_MEMBER_CHANGES) + FINAL_STATE

DELTA_LOAD_TEXT_HISTORY = (
    history_after_each_run(_MEMBER_CHANGES, history=HISTORY_AS_TEXT) + FINAL_STATE
)

DELTA_LOAD_REJECTED_LINES = f"""
    SELECT drop_date AS run_date, file_id, line,
        CASE WHEN field_count < 5 THEN 'too_few_fields' WHEN field_count > 5 THEN 'too_many_fields'
            WHEN NOT sound THEN 'unreadable_cell' WHEN id IS NULL THEN 'null_key'
            WHEN count(DISTINCT (name, age, address, flag)) OVER (PARTITION BY drop_date, id, sound) > 1
            THEN 'conflicting_key' END AS reason,
        CASE WHEN field_count = 5 THEN nullif(bad_columns, '') END AS bad_columns
    FROM ({MEMBER_RECORDS}) QUALIFY reason IS NOT NULL"""

DELTA_LOAD_UNFLAGGED_FILES = (
    history_after_each_run(
        _conflict_free_records(_UNREPLACED_PAYMENTS, list(PAYMENT_FIELDS), "false"),
        history="FROM delivered LIMIT 0",
        key="payment_id",
        values=list(PAYMENT_FIELDS)[1:],
    )
    + FINAL_STATE
)

FULL_REFRESH_LOAD = f"""
    SELECT {", ".join(MEMBER_FIELDS)} FROM ({MEMBER_RECORDS})
    WHERE drop_date = (SELECT max(drop_date) FROM member_lines)"""

INCREMENTAL_DATED_LOAD = f"""
    SELECT drop_date AS load_date, file_name, {", ".join(PAYMENT_FIELDS)} FROM ({_UNREPLACED_PAYMENTS})"""

LOAD_JOB_DISPATCH = f"""{SCHEMA_FIELDS},
    schemas AS (SELECT schema_name, bool_and(field_type IN {LOADABLE_TYPES}) AS loadable FROM latest GROUP BY ALL),
    jobs AS (
        SELECT *,
            CASE WHEN loadable IS NULL THEN 'no_schema' WHEN NOT loadable THEN 'unsupported_type'
                WHEN source_location NOT IN ('member_lines', 'payment_lines') THEN 'no_source'
                WHEN process NOT IN ('d', 'f', 'i') THEN 'unknown_process' ELSE 'loaded' END AS outcome
        FROM load_jobs LEFT JOIN schemas USING (schema_name)),
    taken AS ({_job_records("member_lines", MEMBER_FIELDS)} UNION ALL {_job_records("payment_lines", PAYMENT_FIELDS)}),
    stored AS (
        SELECT job_id FROM taken WHERE sound AND record_key IS NOT NULL
        GROUP BY job_id, record_key HAVING count(DISTINCT record) = 1 AND NOT bool_or(deleted)),
    counted AS (
        SELECT *, (SELECT count(*) FROM taken WHERE job_id = jobs.job_id) AS lines,
            (SELECT count(*) FROM stored WHERE job_id = jobs.job_id) AS versions
        FROM jobs)
    SELECT job_id, outcome, CASE WHEN outcome = 'loaded' THEN lines END AS records,
        CASE WHEN outcome = 'loaded' THEN if(process = 'd', versions, lines) END AS table_rows
    FROM counted"""

DELTA_LOAD_FIRST_RUN = f"""
    SELECT id, name, age, address, '2024-03-05' AS start_date__, {OPEN_END_DATE} AS end_date__
    FROM ({WHOLE_FEED}) WHERE id IS NOT NULL AND NOT deleted"""

DELTA_LOAD_SAME_DAY_RUNS = (
    history_after_each_run(DAILY_FEED, run_date="'2024-03-05'") + FINAL_STATE
)

DELTA_LOAD_RESTART = history_after_each_run(WHOLE_FEED) + FINAL_STATE

_FEED_THEN_EXTRACT = f"""
    SELECT 'during' AS delivery, id, name, age, address, deleted FROM ({WHOLE_FEED})
    UNION ALL SELECT 'final', id, name, age, address, deleted FROM ({LATEST_EXTRACT})
    UNION ALL SELECT unnest(['during', 'final']), NULL, NULL, NULL, NULL, false"""

HISTORY_CONCURRENT_RUNS = f"""{history_after_each_run(_FEED_THEN_EXTRACT, run_date="'2024-03-05'")}
    SELECT if(step = 1, 'during', 'after') AS seen, * EXCLUDE (step) FROM states WHERE step > 0"""

DATED_LAKE_CONTINUE = f"""
    SELECT strftime(drop_date, '%Y/%m/%d') AS folder, file_name, {", ".join(MEMBER_FIELDS)} FROM ({MEMBER_RECORDS})
    WHERE file_id IN (SELECT max(file_id) FROM member_lines GROUP BY drop_date, file_name)"""

LOAD_THEN_REPORT = f"""{history_after_each_run(_MEMBER_CHANGES, history="FROM delivered LIMIT 0")}
    SELECT 'member_versions_agg' AS report, end_date__ AS group_value, count(address) AS n
    FROM ({FINAL_STATE}) GROUP BY end_date__
    UNION ALL {SURVIVOR_REPORTS}"""
