"""Check each query with an exact result against its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from annals.operators.lookups import BROADCAST_BYTES_CONF_KEY
from annals.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support import QUERIES_WITH_SQL, assert_matches_sql, get_query_plan

# Force large-scale query plans on the edge-case lake, and use a time zone with daylight saving time.
_LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "10",
    BROADCAST_BYTES_CONF_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}
_MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def comparisons(
    request, spark, data_root, awkward_lake, empty_lake
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""
    large_scale_session = spark.newSession()
    for key, value in _LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(key, value)
    lakes = {
        "ordinary": (spark, str(data_root / "sf0.001")),
        "awkward": (large_scale_session, awkward_lake),
        "empty": (spark, empty_lake),
    }

    def check_query(lake: str, name: str) -> None:
        (session, data_dir), (query, reference_sql) = (
            lakes[lake],
            QUERIES_WITH_SQL[name],
        )
        result_df = query(session, data_dir)
        assert_matches_sql(result_df, reference_sql, data_dir)
        plan = get_query_plan(result_df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (case["lake"], case["name"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("lake", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, lake, name):
    comparisons[lake, name].result()
