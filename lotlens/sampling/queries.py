"""Sampling queries over a data directory, restricted to lots in one of the three known classes."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import map_concurrently
from lotlens.sampling.balance import compute_class_weights
from lotlens.sampling.draws import SEED, SeededSampler
from lotlens.schema import TARGET
from lotlens.sources.tables import read_known_lots

TUNING_SAMPLE_SIZE = 100_000
DIAGNOSTIC_SAMPLE_SIZE = 20_000
TRIAL_SAMPLE_SIZE = 1_000


def _sample_for_sizes(
    df: DataFrame,
    sample_fn: Callable[[DataFrame, int], DataFrame],
    sizes: Sequence[int],
) -> DataFrame:
    samples = map_concurrently(
        df.sparkSession,
        lambda size: sample_fn(df, size).selectExpr(f"{size} AS sample_size", "*"),
        sizes,
    )
    return reduce(DataFrame.unionByName, samples)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return an 80/20 train/test split stratified by class."""
    return SeededSampler(seed).split(
        read_known_lots(spark, data_dir).select("row_id", TARGET)
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each lot a fold for stratified 3-, 5- and 10-fold cross-validation."""
    return SeededSampler(seed).folds(
        read_known_lots(spark, data_dir).select("row_id", TARGET), counts=(3, 5, 10)
    )


def stratified_subsample(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return two subsamples that preserve class proportions: one for tuning and one for quick trials."""
    lots_df = read_known_lots(spark, data_dir).select("row_id", TARGET)
    return _sample_for_sizes(
        lots_df, SeededSampler(seed).subsample, (TUNING_SAMPLE_SIZE, TRIAL_SAMPLE_SIZE)
    )


def random_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return two simple random samples: one for diagnostics and one for quick trials."""
    lots_df = read_known_lots(spark, data_dir).select("row_id", "bbl", TARGET)
    return _sample_for_sizes(
        lots_df, SeededSampler(seed).sample, (DIAGNOSTIC_SAMPLE_SIZE, TRIAL_SAMPLE_SIZE)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balanced class weights and the majority-class baseline."""
    return compute_class_weights(read_known_lots(spark, data_dir))
