"""Queries over the search space and search checkpoints in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path
from lotlens.tuning import grid, saves
from lotlens.tuning.store import ParamStore


def search_grid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all combinations of each parameter grid, flagging those sampled for evaluation."""
    combos_df = grid.with_candidate_no(
        grid.expand_param_grid(read_table(spark, data_dir, "search_space"))
    )
    return combos_df.selectExpr(
        "model_family",
        "combo_no",
        "param",
        "param_value",
        "candidate_no IS NOT NULL AS picked",
    )


def search_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending candidates of each interrupted search."""
    return saves.get_pending_candidates(
        read_table(spark, data_dir, "search_checkpoints")
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's progress and best score so far."""
    return saves.summarize_progress(read_table(spark, data_dir, "search_checkpoints"))


def best_params_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all search checkpoints into an empty parameter store and return its entries."""
    store = ParamStore(spark, scratch_path(spark, "params"))
    store.apply_saves(read_table(spark, data_dir, "search_checkpoints"))
    return store.entries()
