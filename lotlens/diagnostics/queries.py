"""Diagnostic queries over a data directory, restricted to lots labelled with one of the three classes."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import run_concurrently
from lotlens.diagnostics import collinearity, data
from lotlens.diagnostics.ablation import ablate_features
from lotlens.diagnostics.jobs import HealthChecks, run_diagnostics
from lotlens.models import saved
from lotlens.models.shelf import get_model_dir
from lotlens.sources.tables import read_known_lots, read_table
from lotlens.storage.workspace import scratch_path


def diagnostics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six health checks on the saved models for ``data_dir``, training any missing models first."""
    run_concurrently(
        spark,
        lambda: saved.get_or_train_boosted_version(spark, data_dir),
        lambda: saved.get_or_train_linear_version(spark, data_dir),
    )
    labelled, sales = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "property_sales")
    )
    checks = HealthChecks(spark, labelled, sales, get_model_dir(spark, data_dir))
    return run_diagnostics(checks, scratch_path(spark, "diagnostics")).drop("details")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved boosted model's test metrics with refits that drop unused, collinear or sale features."""
    labelled, sales = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "property_sales")
    )
    return ablate_features(
        labelled, sales, saved.get_or_train_boosted_version(spark, data_dir)
    )


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated feature pairs, in which one of the two features is redundant."""
    return collinearity.build_collinear_pairs_table(
        spark,
        collinearity.compute_lot_feature_moments(read_known_lots(spark, data_dir)),
    )


def collinear_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which features to keep so that no pair is collinear, and the replacement for each dropped feature."""
    return collinearity.build_pruning_table(
        spark,
        collinearity.compute_lot_feature_moments(read_known_lots(spark, data_dir)),
    )


def label_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assessment per square foot and market-to-assessed ratio by label, and check the label ordering."""
    return data.compute_label_profiles(read_known_lots(spark, data_dir))


def sales_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of lots with a qualifying sale, per borough and overall."""
    return data.compute_sales_coverage(
        read_known_lots(spark, data_dir), read_table(spark, data_dir, "property_sales")
    )


def sampled_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall percentage of lots with a qualifying sale from a sample of 10,000 lots."""
    return data.estimate_sales_coverage(
        read_known_lots(spark, data_dir), read_table(spark, data_dir, "property_sales")
    )
