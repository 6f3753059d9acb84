"""Tests for resuming the full rebuild pipeline."""

from dataclasses import replace

import pytest

from lotlens.features.sales import SaleRules
from lotlens.features.table import FeatureRules
from lotlens.plans import rebuild, sql
from lotlens.sources.raw import RollSource, SalesSource
from lotlens.sources.tables import read_table, table_path
from tests.support import assert_matches_sql, get_file_mtimes

STAGES = ("rolls", "panel", "sales", "labelled", "features")


@pytest.fixture
def plan(spark, data_dir, tmp_path):
    roll_source = RollSource(table_path(data_dir, "roll_lines"))
    sales_source = SalesSource(table_path(data_dir, "sale_sheets"))
    return rebuild.RebuildPipeline(spark, roll_source, sales_source, f"{tmp_path}/out")


def run_and_track_rewrites(pipeline):
    """Run the pipeline and return its features and the stages whose output files changed."""
    mtimes_before = {
        stage: get_file_mtimes(f"{pipeline.output}/{stage}") for stage in STAGES
    }
    features_df = pipeline.run().rows.drop("row_id")
    return features_df, [
        stage
        for stage in STAGES
        if get_file_mtimes(f"{pipeline.output}/{stage}") != mtimes_before[stage]
    ]


def test_rerun_resumes_from_failed_stage(plan, data_dir, monkeypatch):
    def simulate_failure(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rebuild, "label_panel", simulate_failure)
        plan.run()

    features_df, rewritten_stages = run_and_track_rewrites(plan)
    assert rewritten_stages == ["labelled", "features"]
    assert_matches_sql(features_df, data_dir, sql.FULL_REBUILD)
    assert run_and_track_rewrites(plan)[1] == []
    assert run_and_track_rewrites(
        replace(plan, feature_rules=FeatureRules(SaleRules(min_price=1)))
    )[1] == ["features"]


def test_late_arriving_year_updates_features_without_reloading_other_years(
    spark, plan, data_dir, tmp_path
):
    read_table(spark, data_dir, "roll_lines").where(
        "fiscal_year <> 'FY2022'"
    ).write.parquet(f"{tmp_path}/early")
    replace(plan, rolls=RollSource(f"{tmp_path}/early")).run()
    mtimes_before = get_file_mtimes(f"{plan.output}/rolls/fiscal_year=FY2026")

    features_df, rewritten_stages = run_and_track_rewrites(plan)
    assert rewritten_stages == ["rolls", "panel", "labelled", "features"]
    assert get_file_mtimes(f"{plan.output}/rolls/fiscal_year=FY2026") == mtimes_before
    assert_matches_sql(features_df, data_dir, sql.FULL_REBUILD)
