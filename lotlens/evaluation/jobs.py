"""Job that writes the model comparison report."""

from pyspark.sql import DataFrame

from lotlens.evaluation.quality import compare_models
from lotlens.storage.reports import write_csv
from lotlens.storage.workspace import materialize


def write_model_comparison(scores: DataFrame, output_path: str) -> DataFrame:
    """Write the comparison of the models in ``scores`` as CSV, best model first, and return it."""
    comparison = materialize(compare_models(scores), "comparison")
    write_csv(comparison.orderBy("model_rank", "model_name"), output_path)
    return comparison
