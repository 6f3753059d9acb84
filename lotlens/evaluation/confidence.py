"""Prediction confidence reports for each model, independent of accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotlens.evaluation.quality import HAS_PROBABILITIES
from lotlens.functions.expressions import case_when, columns, double, quoted
from lotlens.functions.labels import BORDERLINE_CONFIDENCE, CONFIDENCE, PREDICTED
from lotlens.schema import CLASSES, probability_column

CUTOFFS_PCT = (40, 50, 60, 70, 80, 90)


def _with_predictions(scores: DataFrame) -> DataFrame:
    return scores.where(HAS_PROBABILITIES).selectExpr(
        "*", f"{PREDICTED} AS predicted", f"{CONFIDENCE} AS confidence"
    )


def profile_confidence(
    scores: DataFrame, cutoffs_pct: Sequence[int] = CUTOFFS_PCT
) -> DataFrame:
    """Compute mean confidence and the percentage below each cutoff, per model and predicted class (plus 'all')."""
    cutoff_aggs = {
        f"pct_below_{pct}": f"100 * count_if(confidence < {double(pct / 100)}) / count(*)"
        for pct in cutoffs_pct
    }
    return (
        _with_predictions(scores)
        .select("case_id", "model_name", "predicted", "confidence")
        .distinct()
        .selectExpr(
            "model_name", "confidence", "explode(array(predicted, 'all')) AS predicted"
        )
        .groupBy("model_name", "predicted")
        .agg(
            *columns(
                n_cases="count(*)", mean_confidence="avg(confidence)", **cutoff_aggs
            )
        )
    )


def find_borderline(
    scores: DataFrame, threshold: float = BORDERLINE_CONFIDENCE
) -> DataFrame:
    """Return predictions with confidence below ``threshold``, each with its runner-up class."""
    other_probabilities = {
        label: f"IF(predicted = {quoted(label)}, NULL, {probability_column(label)})"
        for label in sorted(CLASSES)
    }
    runner_up_probability = f"greatest({', '.join(other_probabilities.values())})"
    runner_up = case_when(
        (f"{probability} = {runner_up_probability}", quoted(label))
        for label, probability in other_probabilities.items()
    )
    return (
        _with_predictions(scores)
        .where(f"confidence < {double(threshold)}")
        .selectExpr(
            "model_name",
            "case_id",
            "actual",
            "predicted",
            f"{runner_up} AS runner_up",
            "confidence",
            f"confidence - {runner_up_probability} AS margin",
        )
        .distinct()
    )
