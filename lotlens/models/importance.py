"""Feature importance reports for the boosted model, used for feature selection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotlens.features.formulas import SALE_FEATURES
from lotlens.functions.expressions import case_when, columns, is_in, over
from lotlens.functions.numeric import share
from lotlens.storage.reports import read_csv, create_small_dataframe, write_csv

# Features with fewer splits than this are candidates for dropping.
LOW_IMPORTANCE_THRESHOLD = 500
N_TOP_FEATURES = 10

_IMPORTANCE_SCHEMA = {"feature": "string", "importance": "bigint"}


def write_importance(
    spark: SparkSession, split_counts: Mapping[str, int], directory: str
) -> None:
    """Write the feature importances to a model's directory as CSV, in descending order."""
    ranked = sorted(split_counts.items(), key=lambda entry: (-entry[1], entry[0]))
    write_csv(
        create_small_dataframe(spark, ranked, _IMPORTANCE_SCHEMA),
        f"{directory}/importance.csv",
    )


def screen_importance(
    spark: SparkSession, directory: str, threshold: int = LOW_IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Read the saved importances and add each feature's rank, share of all splits and zero/low/keep ``verdict``."""
    rank_window = over(order="importance DESC, feature")
    total = f"sum(importance) {over()}"
    verdict = case_when(
        [("importance = 0", "'zero'"), (f"importance < {threshold}", "'low'")], "'keep'"
    )
    return read_csv(
        spark, f"{directory}/importance.csv", _IMPORTANCE_SCHEMA
    ).selectExpr(
        "*",
        f"row_number() {rank_window} AS importance_rank",
        f"{share('importance', total)} AS share",
        f"{share(f'sum(importance) {rank_window}', total)} AS cumulative_share",
        f"{verdict} AS verdict",
        f"{is_in('feature', SALE_FEATURES)} AS is_sale_feature",
    )


def importance_shares(importance_df: DataFrame) -> DataFrame:
    """Return the percentage of splits on the top features and on the sale features, or nulls if there are no splits."""
    groups = {
        "top_pct": f"importance_rank <= {N_TOP_FEATURES}",
        "sale_pct": "is_sale_feature",
    }
    exprs = {
        name: f"try_divide(100 * sum(importance * int({cond})), sum(importance))"
        for name, cond in groups.items()
    }
    return importance_df.agg(*columns(**exprs))
