"""DuckDB reference SQL for the queries in :mod:`annals.queries.upkeep`."""

from annals.queries.lake_sql import (
    DAILY_FEED,
    FINAL_STATE,
    VERSION_DESC_ORDER,
    OPEN_END_DATE,
    PAYMENTS,
    WHOLE_FEED,
    history_after_each_run,
    versions_as_of,
)

_MEMBER_MONTH_ENDS = """
    SELECT id, last_day(unnest(generate_series(DATE '2023-01-01', DATE '2024-02-01', INTERVAL 1 MONTH))) AS day
    FROM (SELECT DISTINCT id FROM member_history)"""

HISTORY_REPAIR = f"""
    WITH kept AS (
        FROM member_history WHERE id IS NOT NULL AND start_date__ < end_date__
        QUALIFY row_number() OVER (PARTITION BY id, start_date__ ORDER BY {VERSION_DESC_ORDER}) = 1)
    SELECT id, name, age, address, start_date__, least(k.end_date__,
        (SELECT min(n.start_date__) FROM kept n WHERE n.id = k.id AND n.start_date__ > k.start_date__)) AS end_date__
    FROM kept k"""

HISTORY_ROLLBACK = f"""
    SELECT * REPLACE (if(end_date__ > '2023-12-04', {OPEN_END_DATE}, end_date__) AS end_date__)
    FROM member_history WHERE start_date__ <= '2023-12-04'"""

_OTHER_DELIVERIES = f"FROM ({DAILY_FEED}) WHERE delivery <> DATE '2024-02-29'"

HISTORY_WITHDRAW_DELIVERY = f"""
    SELECT * EXCLUDE (withdrawn), count(*) FILTER (NOT withdrawn) AS copies_before,
        count(*) FILTER (withdrawn) AS copies_after
    FROM (SELECT *, false AS withdrawn FROM ({history_after_each_run(DAILY_FEED)} {FINAL_STATE})
        UNION ALL SELECT *, true FROM ({history_after_each_run(_OTHER_DELIVERIES)} {FINAL_STATE}))
    GROUP BY ALL HAVING copies_before <> copies_after"""

HISTORY_RETENTION_ARCHIVE = """
    SELECT if(end_date__ < '2023-07-03', 'archive', 'live') AS store, end_date__,
        count(*) AS row_count, count(DISTINCT id) AS ids, min(start_date__) AS first_start
    FROM member_history GROUP BY ALL"""

HISTORY_ERASE_MEMBERS = f"""
    WITH erased AS (SELECT id FROM ({WHOLE_FEED}) WHERE deleted)
    FROM member_history ANTI JOIN erased USING (id)
    UNION ALL
    SELECT id, NULL, NULL, NULL, start_date__, end_date__ FROM member_history SEMI JOIN erased USING (id)"""

HISTORY_MONTH_END_SNAPSHOTS = f"""
    SELECT day AS month_end, id, name, age, address FROM ({versions_as_of(_MEMBER_MONTH_ENDS)})"""

DATED_TABLE_COMPACTION = f"""
    SELECT DISTINCT * FROM ({PAYMENTS})
    QUALIFY payment_id IS NULL OR leg IS NULL OR seq = max(seq) OVER (PARTITION BY payment_id, leg)"""
