"""Class imbalance metrics."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import columns, over
from lotlens.schema import TARGET


def compute_class_weights(df: DataFrame, label_col: str = TARGET) -> DataFrame:
    """Compute the balanced weight of each class and the majority-class baseline accuracy."""
    total_count = f"sum(n_lots) {over()}"
    majority_count = f"max(n_lots) {over()}"
    counts_df = df.groupBy(label_col).agg(*columns(n_lots="count(*)"))
    return counts_df.selectExpr(
        "*",
        f"{total_count} / (count(*) {over()} * n_lots) AS weight",
        f"n_lots = {majority_count} AS is_majority",
        f"{majority_count} / {total_count} AS baseline",
    )
