"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from lotlens.catalog import AREAS, get_area_queries
from tests.support import assert_matches_sql, settings

QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for area, sql_module in (
        (area, import_module(f"lotlens.{area}.sql")) for area in AREAS
    )
    for name, query in get_area_queries(area).items()
    if hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    datasets = {"sample": (data_dir, 1e-7), "odd": (odd_dir, 1e-6)}

    def compare(name, kind):
        (query, reference_sql), (dataset_dir, tolerance) = (
            QUERIES_WITH_SQL[name],
            datasets[kind],
        )
        assert_matches_sql(
            query(spark, dataset_dir), dataset_dir, reference_sql, tolerance
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["kind"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name, kind):
    comparisons[name, kind].result()


@pytest.mark.parametrize(
    "name", ["peer_labeling", "feature_table", "lot_vs_peers", "label_sanity"]
)
def test_query_matches_sql_with_large_groups_and_auto_broadcast_disabled(
    spark, odd_dir, tiny_group_limit, name
):
    query, reference_sql = QUERIES_WITH_SQL[name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            query(spark, odd_dir), odd_dir, reference_sql, tolerance=1e-6
        )
