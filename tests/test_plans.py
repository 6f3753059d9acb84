"""Tests that physical query plans are suitable for large inputs."""

import re

import pytest

from lotlens.catalog import get_all_queries
from lotlens.labeling.labels import bin_lots, label_all_years, build_yearly_peer_groups
from lotlens.sources.tables import read_table
from tests.support import get_final_plan, settings

NARROW_QUERIES = [
    "structure_features",
    "yoy_features",
    "projection_features",
    "assessment_history",
    "status_history",
]
JOIN_QUERIES = [
    "sale_features",
    "category_codes",
    "lot_lookup",
    "stratified_split",
    "search_grid_candidates",
]


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_narrow_queries_avoid_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_final_plan(get_all_queries()[name](spark, small_dir)),
    )


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_joins_avoid_cartesian_products_and_forced_broadcasts(spark, small_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(get_all_queries()[name](spark, small_dir))
    assert "Join" in plan and not re.search("Cartesian|Broadcast", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(get_all_queries()["sale_aggregates"](spark, small_dir))
    assert "GreaterThanOrEqual(sale_price,50000.0)" in plan
    assert (
        "ReadSchema: struct<bbl:string,sale_price:double,sale_date:timestamp_ntz,sale_year:int>"
        in plan
    )


def test_labelling_does_not_shuffle_wide_rows(spark, small_dir):
    lots_df = bin_lots(read_table(spark, small_dir, "lot_panel"))
    plan = get_final_plan(label_all_years(lots_df, build_yearly_peer_groups(lots_df)))
    assert plan.count("Join") == 1 and "hashpartitioning" not in plan
