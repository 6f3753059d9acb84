"""Access to a data directory's saved models, for queries that use a model rather than train one."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from lotlens.models import boosted_job, linear_job
from lotlens.models.shelf import ModelShelf, get_model_dir
from lotlens.models.training import Training
from lotlens.sources.tables import read_table

logger = logging.getLogger(__name__)


def _get_or_train_version(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    train: Callable[[Training, str], object],
) -> str:
    model_dir = get_model_dir(spark, data_dir)
    registry = ModelShelf(spark, model_dir, kind)
    if registry.latest() is None:
        logger.info(
            "no %s model was saved for %s; fitting one without a search", kind, data_dir
        )
        train(Training.of_folder(spark, data_dir, search=False), model_dir)
    return registry.latest()


def get_or_train_boosted_version(spark: SparkSession, data_dir: str) -> str:
    """Return the directory of the latest boosted model, training one first if none exists."""
    return _get_or_train_version(
        spark, data_dir, boosted_job.KIND, boosted_job.train_boosted_model
    )


def get_or_train_linear_version(spark: SparkSession, data_dir: str) -> str:
    """Return the directory of the latest linear models, training them first if none exist."""
    return _get_or_train_version(
        spark, data_dir, linear_job.KIND, linear_job.train_linear_models
    )


def load_boosted_scorer(spark: SparkSession, data_dir: str) -> boosted_job.Scorer:
    """Load a scorer for the latest boosted model, using the sales in ``data_dir``."""
    sales_df = read_table(spark, data_dir, "property_sales")
    return boosted_job.Scorer.load(
        spark, get_or_train_boosted_version(spark, data_dir), sales_df
    )
