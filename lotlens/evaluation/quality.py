"""Classification metrics for each model, computed from held-out class probabilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, columns, is_in, over, quoted, stack
from lotlens.functions.labels import PREDICTED
from lotlens.functions.numeric import share
from lotlens.schema import CLASSES, probability_column

IS_TEST_CASE = "fold = 0"
IS_VALIDATION_CASE = "fold > 0"
HAS_PROBABILITIES = " AND ".join(
    f"{probability_column(label)} IS NOT NULL" for label in CLASSES
)

# Models whose macro F1 trails the best by more than this are flagged as candidates to drop.
MAX_F1_GAP = 0.03


def _confusion_column(actual: str, predicted: str) -> str:
    return f"{actual}_as_{predicted}"


def _support(label: str) -> str:
    return (
        f"({' + '.join(_confusion_column(label, predicted) for predicted in CLASSES)})"
    )


def _n_predicted(label: str) -> str:
    return f"({' + '.join(_confusion_column(actual, label) for actual in CLASSES)})"


def _f1(label: str) -> str:
    """Build the F1 expression for a class; it is null if the class has no actual or predicted cases."""
    return f"try_divide(2 * {_confusion_column(label, label)}, {_support(label)} + {_n_predicted(label)})"


def _compute_confusion_counts(
    scores: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return one row per group with the nine confusion matrix counts. Duplicate cases are counted once."""
    count_aggs = {
        _confusion_column(
            actual, predicted
        ): f"count_if(actual = {quoted(actual)} AND predicted = {quoted(predicted)})"
        for actual in CLASSES
        for predicted in CLASSES
    }
    return (
        scores.where(f"{HAS_PROBABILITIES} AND {is_in('actual', CLASSES)}")
        .selectExpr("case_id", *group_keys, "actual", f"{PREDICTED} AS predicted")
        .distinct()
        .groupBy(*group_keys)
        .agg(*columns(**count_aggs))
    )


def _compute_overall_metrics(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the case count, accuracy, macro and weighted F1, and majority-class baseline per group."""
    # Summing in sorted order makes models tie exactly when their class scores are the same.
    class_f1s = f"array_sort(array_compact(array({', '.join(map(_f1, CLASSES))})))"
    weighted_f1_sum = " + ".join(
        f"coalesce({_f1(label)}, 0) * {_support(label)}" for label in CLASSES
    )
    metrics = {
        "n_cases": " + ".join(map(_support, CLASSES)),
        "accuracy": f"({' + '.join(_confusion_column(label, label) for label in CLASSES)}) / n_cases",
        "f1_macro": "aggregate(class_f1s, 0D, (total, f1) -> total + f1) / size(class_f1s)",
        "f1_weighted": f"({weighted_f1_sum}) / n_cases",
        "baseline": f"greatest({', '.join(map(_support, CLASSES))}) / n_cases",
    }
    confusion_counts = _compute_confusion_counts(scores, group_keys).selectExpr(
        "*", f"{class_f1s} AS class_f1s"
    )
    return confusion_counts.selectExpr(*group_keys, *aliased(metrics))


def build_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count test cases by predicted class, with one row per model and actual class."""
    rows = [
        (
            quoted(actual),
            class_no,
            *(_confusion_column(actual, predicted) for predicted in CLASSES),
        )
        for class_no, actual in enumerate(CLASSES, 1)
    ]
    column_names = ["actual", "class_no", *(f"as_{label}" for label in CLASSES)]
    return _compute_confusion_counts(
        scores.where(IS_TEST_CASE), ["model_name"]
    ).selectExpr("model_name", stack(column_names, rows))


def compute_class_metrics(scores: DataFrame) -> DataFrame:
    """Compute test set precision, recall and F1 per model and class. Undefined metrics default to 0."""
    rows = [
        (
            quoted(label),
            _support(label),
            _n_predicted(label),
            _confusion_column(label, label),
        )
        for label in CLASSES
    ]
    return (
        _compute_confusion_counts(scores.where(IS_TEST_CASE), ["model_name"])
        .selectExpr(
            "model_name", stack(["label", "support", "n_predicted", "n_correct"], rows)
        )
        .selectExpr(
            "*",
            f"{share('n_correct', 'n_predicted')} AS class_precision",
            f"{share('n_correct', 'support')} AS class_recall",
            f"{share('2 * n_correct', 'support + n_predicted')} AS f1",
        )
    )


def compare_models(scores: DataFrame, max_gap: float = MAX_F1_GAP) -> DataFrame:
    """Rank models by test macro F1 and flag those more than ``max_gap`` below the best."""
    return (
        _compute_overall_metrics(scores.where(IS_TEST_CASE), ["model_name"])
        .selectExpr("*", "rank() OVER (ORDER BY f1_macro DESC) AS model_rank")
        .selectExpr("*", f"max(f1_macro) {over()} - f1_macro AS gap")
        .selectExpr("*", f"gap > {max_gap} AS consider_dropping")
    )


def summarize_folds(scores: DataFrame) -> DataFrame:
    """Compute each model's mean and population standard deviation of macro F1 across cross-validation folds."""
    fold_metrics = _compute_overall_metrics(
        scores.where(IS_VALIDATION_CASE), ["model_name", "fold"]
    )
    return fold_metrics.groupBy("model_name").agg(
        *columns(
            n_folds="int(count(*))",
            cv_f1_macro="avg(f1_macro)",
            cv_f1_std="stddev_pop(f1_macro)",
        )
    )
