"""DuckDB reference SQL for the queries in :mod:`annals.queries.changes`."""

from annals.queries.lake_sql import (
    DAILY_EXTRACTS,
    DAILY_FEED,
    FINAL_STATE,
    VERSION_DESC_ORDER,
    MEMBER_COLUMNS,
    OPEN_END_DATE,
    OPEN_ROWS,
    PAYMENTS,
    WHOLE_FEED,
    history_after_each_run,
    null_safe_equals,
    utc,
    utc_day,
)

_ACTION = f"""
    CASE WHEN count(c.id) = 0 THEN 'as_is'
        WHEN bool_or(c.deleted) THEN CASE WHEN count(h.id) > 0 THEN 'delete' ELSE 'delete_unknown' END
        WHEN count(h.id) = 0 THEN 'insert'
        WHEN bool_and({null_safe_equals("h", "c")}) THEN 'unchanged' ELSE 'update' END"""

_TIMED_RECORDS = f"""
    SELECT DISTINCT * REPLACE ({utc("changed_at")} AS changed_at), flag IS NOT DISTINCT FROM 'd' AS deleted
    FROM member_feed WHERE id IS NOT NULL AND changed_at IS NOT NULL"""

SCD2_FLAGGED_APPLY = history_after_each_run(WHOLE_FEED) + FINAL_STATE

SCD2_DAILY_BACKFILL = history_after_each_run(DAILY_FEED) + FINAL_STATE

SCD2_UPSERT_APPLY = history_after_each_run(DAILY_EXTRACTS) + FINAL_STATE

SCD2_FROM_FULL_EXTRACTS = (
    history_after_each_run(DAILY_EXTRACTS, close_missing=True) + FINAL_STATE
)

SCD2_ADDED_COLUMN = (
    history_after_each_run(
        DAILY_EXTRACTS,
        "SELECT *, NULL::VARCHAR AS tier FROM member_history",
        values=(*MEMBER_COLUMNS, "tier"),
    )
    + FINAL_STATE
)

SCD2_TRACKED_COLUMNS = f"""
    WITH c AS ({WHOLE_FEED}),
    met AS (
        SELECT h.*, c.age AS new_age, c.id IS NOT NULL AS named,
            named AND NOT c.deleted AND {null_safe_equals("h", "c", ["name", "address"])} AS stays
        FROM member_history h LEFT JOIN c ON c.id = h.id AND h.end_date__ = {OPEN_END_DATE})
    SELECT id, name, CASE WHEN stays THEN new_age ELSE age END AS age, address, start_date__,
        CASE WHEN named AND NOT stays THEN '2024-03-05' ELSE end_date__ END AS end_date__
    FROM met
    UNION ALL
    SELECT id, name, age, address, '2024-03-05', {OPEN_END_DATE} FROM c
    WHERE id IS NOT NULL AND NOT deleted AND id NOT IN (SELECT id FROM met WHERE stays)"""

SCD2_CHANGE_SET = f"""
    WITH c AS ({WHOLE_FEED}), h AS ({OPEN_ROWS})
    SELECT CASE WHEN c.deleted THEN 'deleted' ELSE 'superseded' END AS kind, h.* REPLACE ('2024-03-05' AS end_date__)
    FROM h JOIN c ON c.id = h.id WHERE c.deleted OR NOT {null_safe_equals("h", "c")}
    UNION ALL
    SELECT CASE WHEN id IN (SELECT id FROM h) THEN 'new_version' ELSE 'inserted' END,
        id, name, age, address, '2024-03-05', {OPEN_END_DATE}
    FROM c WHERE id IS NOT NULL AND NOT deleted AND NOT EXISTS (FROM h WHERE h.id = c.id AND {null_safe_equals("h", "c")})"""

SCD2_CLASSIFY_CHANGES = f"""
    SELECT coalesce(h.id, c.id) AS id, {_ACTION} AS action,
        action = 'update' AND bool_or(h.name IS DISTINCT FROM c.name) AS name_changed,
        action = 'update' AND bool_or(h.age IS DISTINCT FROM c.age) AS age_changed,
        action = 'update' AND bool_or(h.address IS DISTINCT FROM c.address) AS address_changed
    FROM ({OPEN_ROWS}) h FULL JOIN (FROM ({WHOLE_FEED}) WHERE id IS NOT NULL) c ON c.id = h.id
    GROUP BY coalesce(h.id, c.id)"""

SCD2_RUN_REPORT = f"""{history_after_each_run(DAILY_FEED)},
    actions AS (
        SELECT coalesce(h.step + 1, c.step) AS step, {_ACTION} AS action
        FROM (FROM states WHERE end_date__ = {OPEN_END_DATE} AND id IS NOT NULL) h
        FULL JOIN changes c ON c.id = h.id AND c.step = h.step + 1
        GROUP BY coalesce(h.step + 1, c.step), coalesce(h.id, c.id))
    SELECT delivery AS run_date, action, count(*) AS ids FROM actions JOIN runs USING (step) GROUP BY ALL"""

EXTRACT_DIFF_FEED = f"""
    WITH days AS (
        SELECT extract_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_date
        FROM (SELECT DISTINCT extract_date FROM member_extracts)),
    new AS (FROM ({DAILY_EXTRACTS}) WHERE id IS NOT NULL),
    old AS (FROM new JOIN days USING (extract_date) WHERE next_date IS NOT NULL)
    SELECT new.extract_date, new.id, new.name, new.age, new.address, if(old.id IS NULL, 'i', 'u') AS flag
    FROM new LEFT JOIN old ON old.id = new.id AND old.next_date = new.extract_date
    WHERE old.id IS NULL OR NOT {null_safe_equals("old", "new")}
    UNION ALL
    SELECT next_date, id, name, age, address, 'd'
    FROM old ANTI JOIN new ON old.id = new.id AND old.next_date = new.extract_date"""

SCD2_COMPOSITE_KEY = f"""
    WITH counted AS (
        SELECT *, (member_id, paid_at, value_date, amount, fee_rate, settled, channel, memo) AS content
        FROM ({PAYMENTS}) WHERE payment_id IS NOT NULL AND leg IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY payment_id, leg, load_date ORDER BY seq DESC) = 1),
    starts AS (
        FROM counted
        QUALIFY lag(content) OVER (PARTITION BY payment_id, leg ORDER BY load_date) IS DISTINCT FROM content)
    SELECT * EXCLUDE (seq, load_date, content), load_date::VARCHAR AS start_date__,
        lead(load_date::VARCHAR, 1, {OPEN_END_DATE}) OVER (PARTITION BY payment_id, leg ORDER BY load_date) AS end_date__
    FROM starts"""

SCD2_EVENT_TIME_REBUILD = f"""
    WITH counted AS (
        SELECT *, CASE WHEN NOT deleted THEN (name, age, address) END AS content FROM ({_TIMED_RECORDS})
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY seq DESC) = 1),
    turns AS (FROM counted QUALIFY lag(content) OVER (PARTITION BY id ORDER BY changed_at) IS DISTINCT FROM content)
    SELECT id, name, age, address, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS valid_to
    FROM turns QUALIFY NOT deleted"""

SCD2_BACKDATED_CORRECTIONS = f"""
    WITH c AS (
        SELECT *, changed_at::DATE::VARCHAR AS day FROM ({_TIMED_RECORDS})
        QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY changed_at DESC, seq DESC) = 1),
    days AS (SELECT id, day FROM c UNION SELECT id, unnest([start_date__, end_date__]) FROM member_history)
    SELECT id, name, age, address, start_date__, coalesce(
        (SELECT min(day) FROM c WHERE c.id = h.id AND h.start_date__ <= day AND day < h.end_date__),
        h.end_date__) AS end_date__
    FROM member_history h
    UNION ALL
    SELECT id, name, age, address, day,
        coalesce((SELECT min(d.day) FROM days d WHERE d.id = c.id AND d.day > c.day), {OPEN_END_DATE})
    FROM c WHERE NOT deleted"""

SCD2_BITEMPORAL_HISTORY = f"""
    WITH days AS (
        SELECT feed_date AS known_on, lead(feed_date, 1, DATE {OPEN_END_DATE}) OVER (ORDER BY feed_date) AS next_day
        FROM (SELECT DISTINCT feed_date FROM member_feed)),
    beliefs AS (
        SELECT *, lead(changed_at) OVER (PARTITION BY id, known_on ORDER BY changed_at, seq) AS valid_to
        FROM ({_TIMED_RECORDS}) JOIN days ON feed_date <= known_on)
    SELECT seq, id, name, age, address, changed_at AS valid_from, valid_to,
        min(known_on) AS known_from, nullif(max(next_day), DATE {OPEN_END_DATE}) AS known_to
    FROM beliefs WHERE NOT deleted AND valid_to IS DISTINCT FROM changed_at GROUP BY ALL"""

SCD2_INFERRED_MEMBERS = f"""
    SELECT member_id AS id, NULL::VARCHAR AS name, NULL::INTEGER AS age, NULL::VARCHAR AS address,
        min(coalesce({utc_day("paid_at")}, load_date))::VARCHAR AS start_date__, {OPEN_END_DATE} AS end_date__
    FROM payments ANTI JOIN member_history h ON h.id = member_id WHERE member_id IS NOT NULL GROUP BY member_id"""

CURRENT_TABLE_MERGE = f"""
    WITH c AS (
        FROM member_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_date DESC, seq DESC) = 1)
    SELECT id, name, age, address, seq AS last_seq FROM c WHERE flag IS DISTINCT FROM 'd'
    UNION ALL
    SELECT id, name, age, address, NULL FROM ({OPEN_ROWS}) ANTI JOIN c USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {VERSION_DESC_ORDER}) = 1"""

FEED_AUDIT = f"""
    WITH r AS (SELECT *, count(*) AS copies FROM member_feed GROUP BY ALL),
    checked AS (
        SELECT *, count(*) OVER (PARTITION BY feed_date, id) AS records,
            EXISTS (FROM ({OPEN_ROWS}) h WHERE h.id = r.id)
            OR EXISTS (FROM r e WHERE e.id = r.id AND e.seq < r.seq AND e.flag IS DISTINCT FROM 'd') AS known
        FROM r),
    counts AS (
        SELECT feed_date, sum(copies - 1)::BIGINT AS repeated_row, count(*) FILTER (id IS NULL) AS null_id,
            count(DISTINCT id) FILTER (records > 1) AS duplicate_id, count(*) FILTER (flag IS NULL) AS null_flag,
            count(*) FILTER (flag NOT IN ('i', 'u', 'd')) AS unknown_flag,
            count(id) FILTER (flag = 'd' AND NOT known) AS delete_unknown
        FROM checked GROUP BY feed_date)
    FROM counts
    UNPIVOT (n FOR issue IN (repeated_row, null_id, duplicate_id, null_flag, unknown_flag, delete_unknown))"""

FEED_REJECTS = """
    SELECT * EXCLUDE (changed_at), if(id IS NULL, 'null_id', 'conflicting_id') AS reason
    FROM (SELECT DISTINCT * FROM member_feed)
    QUALIFY id IS NULL OR count(DISTINCT (name, age, address, flag)) OVER (PARTITION BY feed_date, id) > 1"""

FEED_COLUMN_PROFILE = """
    WITH cells AS (
        SELECT feed_date, unnest(['id', 'name', 'age', 'address', 'flag']) AS column_name,
            unnest([id::VARCHAR, name, age::VARCHAR, address, flag]) AS cell
        FROM member_feed)
    SELECT feed_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER (trim(cell, ' ') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
        max(occurrences) AS top_count, max(length(cell))::INTEGER AS max_length
    FROM (SELECT *, count(cell) OVER (PARTITION BY feed_date, column_name, cell) AS occurrences FROM cells)
    GROUP BY ALL"""

LATE_ARRIVAL_REPORT = f"""
    SELECT load_date, count(*) AS records, count(*) FILTER (day IS NULL) AS undated,
        count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay IN (0, 1)) AS on_time,
        count(*) FILTER (delay >= 2) AS late, count(DISTINCT day) FILTER (delay >= 2) AS late_days,
        max(delay)::INTEGER AS max_delay
    FROM (SELECT DISTINCT seq, load_date, {utc_day("paid_at")} AS day, load_date - day AS delay FROM payments)
    GROUP BY load_date"""
