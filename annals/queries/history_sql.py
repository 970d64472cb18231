"""DuckDB reference SQL for the expected results of :mod:`annals.queries.history`."""

from annals.queries.lake_sql import (
    LATEST_EXTRACT,
    OPEN_END_DATE,
    OPEN_ROWS,
    PAYMENTS,
    versions_as_of,
    null_safe_equals,
)

_NUMBERED_VERSIONS = """
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY start_date__, end_date__, name NULLS FIRST, age NULLS FIRST, address NULLS FIRST
    )::INTEGER AS version_no
    FROM (SELECT DISTINCT * FROM member_history WHERE id IS NOT NULL)"""

_PAYMENT_RECORDS = f"SELECT DISTINCT seq, member_id, paid_at, member_id AS id, paid_at::DATE AS day FROM ({PAYMENTS})"


def _members_as_of(day: str) -> str:
    return versions_as_of(f"SELECT id, DATE '{day}' AS day FROM member_history")


SCD2_CURRENT_VIEW = f"SELECT * EXCLUDE (end_date__) FROM member_history WHERE end_date__ = {OPEN_END_DATE}"

HISTORY_AS_OF = f"SELECT * EXCLUDE (day) FROM ({_members_as_of('2023-10-02')})"

HISTORY_DIFF_BETWEEN_DATES = f"""
    SELECT coalesce(o.id, n.id) AS id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        o.name AS old_name, o.age AS old_age, o.address AS old_address,
        n.name AS new_name, n.age AS new_age, n.address AS new_address
    FROM ({_members_as_of("2023-07-03")}) o FULL JOIN ({_members_as_of("2024-01-01")}) n ON o.id = n.id
    WHERE o.id IS NULL OR n.id IS NULL OR NOT {null_safe_equals("o", "n")}"""

HISTORY_VERSION_KEYS = f"""
    SELECT row_number() OVER (ORDER BY id, version_no) AS version_key, *,
        version_no IS NOT DISTINCT FROM
            max(version_no) FILTER (end_date__ = {OPEN_END_DATE}) OVER (PARTITION BY id) AS is_current
    FROM ({_NUMBERED_VERSIONS})"""

HISTORY_COLUMN_CHANGES = f"""
    WITH v AS ({_NUMBERED_VERSIONS})
    FROM (
        SELECT n.id, n.version_no, unnest(['name', 'age', 'address']) AS column_name, n.start_date__ AS changed_on,
            unnest([o.name, o.age::VARCHAR, o.address]) AS old_value,
            unnest([n.name, n.age::VARCHAR, n.address]) AS new_value
        FROM v n JOIN v o ON o.id = n.id AND o.version_no = n.version_no - 1)
    WHERE old_value IS DISTINCT FROM new_value"""

HISTORY_TO_CHANGE_FEED = f"""
    WITH borders AS (
        FROM (SELECT id, unnest([start_date__, end_date__])::DATE AS day FROM member_history) WHERE day <> DATE {OPEN_END_DATE}),
    n AS ({versions_as_of("FROM borders")}),
    o AS ({versions_as_of("SELECT id, day - 1 AS day FROM borders")})
    SELECT n.id, n.day AS change_date, if(o.id IS NULL, 'i', 'u') AS flag, n.name, n.age, n.address
    FROM n LEFT JOIN o ON o.id = n.id AND o.day + 1 = n.day WHERE o.id IS NULL OR NOT {null_safe_equals("o", "n")}
    UNION ALL
    SELECT id, day + 1, 'd', name, age, address FROM o ANTI JOIN n ON o.id = n.id AND o.day + 1 = n.day"""

HISTORY_DAILY_COUNTS = """
    WITH days AS (SELECT DATE '2023-01-01' + n::INTEGER AS calendar_day FROM range(425) t(n)),
    v AS (
        SELECT id, start_date__::DATE AS since, end_date__::DATE AS until
        FROM (SELECT DISTINCT * FROM member_history WHERE id IS NOT NULL))
    SELECT calendar_day,
        (SELECT count(DISTINCT id) FROM v WHERE since <= calendar_day AND calendar_day < until) AS members,
        (SELECT count(*) FROM v WHERE since = calendar_day) AS versions_opened,
        (SELECT count(*) FROM v WHERE until = calendar_day) AS versions_closed
    FROM days"""

HISTORY_INTEGRITY_AUDIT = f"""
    WITH v AS ({_NUMBERED_VERSIONS}), covering AS (FROM v WHERE start_date__ < end_date__),
    counts AS (
        SELECT id, 'null_id' AS issue, count(*) AS n FROM member_history WHERE id IS NULL GROUP BY id
        UNION ALL
        SELECT id, 'repeated_row', count(*) - count(DISTINCT h) FROM member_history h WHERE id IS NOT NULL GROUP BY id
        UNION ALL
        SELECT id, 'extra_open', count(*) - 1 FROM v WHERE end_date__ = {OPEN_END_DATE} GROUP BY id
        UNION ALL
        SELECT id, 'backwards', count(*) FROM v WHERE start_date__ > end_date__ GROUP BY id
        UNION ALL
        SELECT id, 'overlap', count(*) FROM covering a WHERE EXISTS (
            FROM covering b WHERE b.id = a.id AND b.version_no <> a.version_no
                AND b.start_date__ < a.end_date__ AND a.start_date__ < b.end_date__)
        GROUP BY id
        UNION ALL
        SELECT id, 'gap', count(DISTINCT end_date__) FROM covering a
        WHERE EXISTS (FROM covering b WHERE b.id = a.id AND b.start_date__ > a.end_date__) AND NOT EXISTS (
            FROM covering b WHERE b.id = a.id AND b.start_date__ <= a.end_date__ AND a.end_date__ < b.end_date__)
        GROUP BY id)
    FROM counts WHERE n > 0"""

HISTORY_MERGE_EQUAL_VERSIONS = f"""
    WITH v AS (FROM member_history WHERE id IS NOT NULL AND start_date__ < end_date__),
    firsts AS (
        FROM v a WHERE NOT EXISTS (
            FROM v b WHERE b.id = a.id AND {null_safe_equals("a", "b")}
                AND b.start_date__ < a.start_date__ AND a.start_date__ <= b.end_date__)),
    placed AS (
        SELECT *, (
            SELECT max(f.start_date__) FROM firsts f
            WHERE f.id = v.id AND {null_safe_equals("f", "v")} AND f.start_date__ <= v.start_date__) AS since
        FROM v)
    SELECT id, name, age, address, since AS start_date__, max(end_date__) AS end_date__, count(*) AS merged_rows
    FROM placed GROUP BY id, name, age, address, since
    UNION ALL
    SELECT *, 1 FROM member_history WHERE id IS NULL OR start_date__ >= end_date__"""

HISTORY_EXTRACT_RECONCILE = f"""
    WITH compared AS (
        SELECT coalesce(h.id, e.id) AS id, count(h.id) AS open_rows, count(e.id) AS extract_rows, concat_ws(',',
            CASE WHEN bool_or(h.name IS DISTINCT FROM e.name) THEN 'name' END,
            CASE WHEN bool_or(h.age IS DISTINCT FROM e.age) THEN 'age' END,
            CASE WHEN bool_or(h.address IS DISTINCT FROM e.address) THEN 'address' END) AS differing
        FROM ({OPEN_ROWS}) h FULL JOIN (FROM ({LATEST_EXTRACT}) WHERE id IS NOT NULL) e ON e.id = h.id
        GROUP BY coalesce(h.id, e.id))
    SELECT id,
        CASE WHEN open_rows = 0 THEN 'missing_in_history' WHEN extract_rows = 0 THEN 'missing_in_extract'
            WHEN differing <> '' THEN 'different' END AS finding,
        open_rows, CASE WHEN finding = 'different' THEN differing END AS differing_columns
    FROM compared WHERE finding IS NOT NULL"""

DURABLE_MEMBER_KEYS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT unnest([a.id, b.id]) AS one, unnest([b.id, a.id]) AS other
        FROM member_history a JOIN member_history b
            ON a.end_date__ = b.start_date__ AND a.name = b.name AND a.address = b.address
        WHERE a.id <> b.id AND a.end_date__ <> {OPEN_END_DATE} AND a.name <> '' AND a.address <> ''),
    reached AS (
        SELECT DISTINCT id, id AS relative FROM member_history WHERE id IS NOT NULL
        UNION
        SELECT id, other FROM reached JOIN links ON one = relative)
    SELECT id, min(relative) AS durable_id, count(*) AS group_size FROM reached GROUP BY id"""

PAYMENTS_POINT_IN_TIME_JOIN = f"""
    WITH r AS ({_PAYMENT_RECORDS})
    SELECT seq, member_id, paid_at, v.id IS NOT NULL AS matched, name, age, address, start_date__
    FROM r LEFT JOIN ({versions_as_of("FROM r")}) v ON v.id = r.id AND v.day = r.day"""

PAYMENTS_WITHOUT_VERSION = f"""
    WITH r AS ({_PAYMENT_RECORDS}),
    lives AS (
        SELECT id, min(start_date__)::DATE AS since, max(end_date__)::DATE AS until
        FROM member_history WHERE start_date__ < end_date__ GROUP BY id)
    SELECT seq, member_id, paid_at,
        CASE WHEN member_id IS NULL THEN 'null_member' WHEN paid_at IS NULL THEN 'null_time'
            WHEN since IS NULL THEN 'unknown_member' WHEN day < since THEN 'before_first'
            WHEN day >= until THEN 'after_last' ELSE 'in_gap' END AS reason
    FROM r ANTI JOIN ({versions_as_of("FROM r")}) v USING (id, day) LEFT JOIN lives USING (id)"""

PAYMENTS_AS_WAS_AS_IS_REPORT = f"""
    WITH r AS (
        SELECT member_id AS id, paid_at::DATE AS day, amount FROM ({PAYMENTS})
        WHERE payment_id IS NOT NULL AND leg IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY payment_id, leg ORDER BY seq DESC) = 1)
    SELECT trim(string_split(was.address, ',')[-1], ' ') AS region_then,
        trim(string_split(today.address, ',')[-1], ' ') AS region_now,
        count(*) AS legs, sum(amount) FILTER (isfinite(amount)) AS amount_total
    FROM r LEFT JOIN ({versions_as_of("FROM r")}) was ON was.id = r.id AND was.day = r.day
    LEFT JOIN ({_members_as_of("2024-03-05")}) today ON today.id = r.id
    GROUP BY ALL"""

HISTORY_PERIOD_JOIN = f"""
    WITH restated AS (
        SELECT *, load_date::VARCHAR AS since,
            lead(load_date::VARCHAR, 1, {OPEN_END_DATE}) OVER (PARTITION BY payment_id, leg ORDER BY load_date) AS until
        FROM (FROM payments WHERE payment_id IS NOT NULL AND leg IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY payment_id, leg, load_date ORDER BY seq DESC) = 1))
    SELECT seq, payment_id, leg, member_id, amount, settled, id IS NOT NULL AS matched, name, age, address,
        greatest(since, start_date__) AS valid_from, least(until, end_date__) AS valid_to
    FROM restated LEFT JOIN (SELECT DISTINCT * FROM member_history)
        ON id = member_id AND greatest(since, start_date__) < least(until, end_date__)"""
