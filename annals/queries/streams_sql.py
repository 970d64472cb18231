"""DuckDB reference SQL for the final results of :mod:`annals.queries.streams`, computed over the full tables."""

from annals.queries.lake_sql import (
    DAILY_FEED,
    FINAL_STATE,
    VERSION_DESC_ORDER,
    OPEN_ROWS,
    PAYMENTS,
    history_after_each_run,
    utc,
    utc_day,
)

STREAM_FILE_PICKUP_ONCE = """
    SELECT file_id, dense_rank() OVER (ORDER BY drop_date)::INTEGER AS pickup_run, line
    FROM member_lines QUALIFY line_no > 1 AND trim(line, ' ') <> ''"""

STREAM_SCD2_HISTORY = history_after_each_run(DAILY_FEED) + FINAL_STATE

STREAM_DATED_LOAD = f"SELECT DISTINCT * FROM ({PAYMENTS})"

STREAM_LATEST_STATE = f"""
    SELECT id, seq, {utc("changed_at")} AS changed_at, deleted,
        if(deleted, NULL, name) AS name, if(deleted, NULL, age) AS age, if(deleted, NULL, address) AS address
    FROM (
        SELECT *, flag IS NOT DISTINCT FROM 'd' AS deleted FROM member_feed WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, seq DESC) = 1)"""

STREAM_GROUP_COUNT = f"""
    SELECT {utc_day("paid_at")} AS paid_day, channel, count(member_id) AS count_member_id FROM payments GROUP BY ALL"""

STREAM_PAYMENT_ENRICHMENT = f"""
    WITH h AS ({OPEN_ROWS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {VERSION_DESC_ORDER}) = 1)
    SELECT seq, payment_id, member_id, id IS NOT NULL AS matched, name, age, address
    FROM payments LEFT JOIN h ON id = member_id"""
