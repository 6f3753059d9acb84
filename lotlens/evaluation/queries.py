"""Evaluation queries over the held-out scores in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.evaluation import confidence, quality
from lotlens.evaluation.jobs import write_model_comparison
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of actual versus predicted class on each model's test set."""
    return quality.build_confusion_matrix(_scores(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support per class on each model's test set."""
    return quality.compute_class_metrics(_scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models ranked by test macro F1, with the majority-class baseline."""
    return write_model_comparison(
        _scores(spark, data_dir), scratch_path(spark, "comparison")
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each model's macro F1 across cross-validation folds."""
    return quality.summarize_folds(_scores(spark, data_dir))


def confidence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's mean confidence and the percentage of predictions below each of six cutoffs."""
    return confidence.profile_confidence(_scores(spark, data_dir))


def borderline_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose confidence is too low to assign a label."""
    return confidence.find_borderline(_scores(spark, data_dir))
