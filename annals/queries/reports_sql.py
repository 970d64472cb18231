"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`annals.queries.reports`."""

from annals.queries.lake_sql import DAILY_FEED, OPEN_END_DATE, history_after_each_run

GROUP_COUNT_SIDE_TABLE = """
    WITH run AS (
        SELECT sa2_maincode_2016, count(c11_p_add_dl_15_19)::VARCHAR AS count_c11_p_add_dl_15_19
        FROM census_blocks GROUP BY sa2_maincode_2016)
    FROM run UNION ALL FROM run"""

SURVIVOR_REPORTS = """
    SELECT 'survival_by_gender' AS report, sex AS group_value, count(sex) AS survivors
    FROM passengers WHERE survived = 1 GROUP BY sex
    UNION ALL
    SELECT 'survival_by_pclass', pclass::VARCHAR, count(pclass) FROM passengers WHERE survived = 1 GROUP BY pclass"""

GROUP_COUNT_ALL_MEASURES = " UNION ALL ".join(
    f"""
    SELECT sa2_maincode_2016, 'c11_p_add_dl_{age_band}' AS measure, count(*) AS group_rows,
        count(c11_p_add_dl_{age_band}) AS filled
    FROM census_blocks GROUP BY sa2_maincode_2016"""
    for age_band in ("15_19", "20_24", "25_34", "35_44")
)

GROUP_COUNT_AFTER_EACH_RUN = f"""{history_after_each_run(DAILY_FEED)}
    SELECT delivery AS run_date, age, count(address) AS count_address
    FROM states JOIN runs USING (step) WHERE end_date__ = {OPEN_END_DATE} GROUP BY ALL"""

SURVIVAL_RATE_SUMMARY = """
    SELECT ['sex_pclass', 'sex', 'pclass', 'all'][grouping(sex, pclass) + 1] AS level, sex, pclass,
        count(*) AS passenger_rows, count(*) FILTER (survived IN (0, 1)) AS known,
        count(*) FILTER (survived = 1) AS survivors, survivors / nullif(known, 0) AS survival_rate
    FROM passengers GROUP BY CUBE (sex, pclass)"""
