"""Classification metrics for a single set of predictions, used during training.

:mod:`lotlens.evaluation` computes the same metrics in Spark, for the stored scores of any number of models.
"""

from dataclasses import dataclass
from enum import StrEnum

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lotlens.schema import CLASSES, TARGET
from lotlens.storage.reports import create_small_dataframe

CLASS_REPORT_SCHEMA = {
    "label": "string",
    **dict.fromkeys(("class_precision", "class_recall", "f1"), "double"),
    **dict.fromkeys(("support", *(f"as_{label}" for label in CLASSES)), "bigint"),
}


class Scoring(StrEnum):
    """Metrics for ranking the candidates of a hyperparameter search."""

    F1_MACRO = "f1_macro"
    F1_WEIGHTED = "f1_weighted"
    ACCURACY = "accuracy"


def compute_confusion_matrix(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    """Compute the confusion matrix from two arrays of indices into ``CLASSES``."""
    n_classes = len(CLASSES)
    return np.bincount(
        actual * n_classes + predicted, minlength=n_classes * n_classes
    ).reshape(n_classes, n_classes)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@dataclass(frozen=True)
class Confusion:
    """A confusion matrix of actual (rows) by predicted (columns) classes, in ``CLASSES`` order."""

    counts: np.ndarray

    @staticmethod
    def of(predictions_df: DataFrame) -> "Confusion":
        """Build the confusion matrix from a DataFrame with the target and ``predicted`` columns."""
        counts = np.zeros((len(CLASSES), len(CLASSES)), dtype=np.int64)
        for actual, predicted, count in (
            predictions_df.groupBy(TARGET, "predicted").count().collect()
        ):
            counts[CLASSES.index(actual), CLASSES.index(predicted)] = count
        return Confusion(counts)

    @property
    def n_cases(self) -> int:
        """The number of predictions."""
        return int(self.counts.sum())

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions."""
        return float(_safe_divide(self.counts.trace(), self.counts.sum()))

    @property
    def f1_macro(self) -> float:
        """The unweighted mean F1 over the classes present in the actual or predicted labels."""
        return float(
            _safe_divide(
                self._f1.sum(), np.count_nonzero(self._support + self._n_predicted)
            )
        )

    @property
    def f1_weighted(self) -> float:
        """The mean F1 weighted by class support."""
        return float(_safe_divide(self._f1 @ self._support, self.counts.sum()))

    def class_report(self, spark: SparkSession) -> DataFrame:
        """Return each class's precision, recall, F1, support and confusion matrix row, in ``CLASSES`` order."""
        return create_small_dataframe(spark, self._per_class(), CLASS_REPORT_SCHEMA)

    def _per_class(self) -> list[tuple]:
        tp = self.counts.diagonal()
        metrics = (
            _safe_divide(tp, self._n_predicted),
            _safe_divide(tp, self._support),
            self._f1,
            self._support,
        )
        return list(
            zip(CLASSES, *(column.tolist() for column in (*metrics, *self.counts.T)))
        )

    def __str__(self) -> str:
        lines = [
            f"  {label:14} precision {precision:.4f}  recall {recall:.4f}  F1 {f1:.4f}  predicted as {row}"
            for label, precision, recall, f1, _, *row in self._per_class()
        ]
        summary = f"accuracy {self.accuracy:.4f}, macro F1 {self.f1_macro:.4f}, weighted F1 {self.f1_weighted:.4f}"
        return "\n".join([summary, *lines])

    @property
    def _support(self) -> np.ndarray:
        return self.counts.sum(axis=1)

    @property
    def _n_predicted(self) -> np.ndarray:
        return self.counts.sum(axis=0)

    @property
    def _f1(self) -> np.ndarray:
        return _safe_divide(
            2 * self.counts.diagonal(), self._support + self._n_predicted
        )


def score_folds(
    folds: list[Confusion], scoring: Scoring = Scoring.F1_MACRO
) -> np.ndarray:
    """Return the ``scoring`` metric for each non-empty fold."""
    return np.array([getattr(fold, scoring) for fold in folds if fold.n_cases])
