"""Linear classifiers with the modified Huber loss, which Spark ML does not provide.

Classes are fitted one-vs-rest. The loss is piecewise quadratic, so Newton's method needs only about ten passes
over the data. In each pass, the tasks sum the loss, gradient and Hessian over their rows. All classes and
all cross-validation folds share these passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel

from lotlens.features.table import FeatureTable
from lotlens.functions.expressions import case_when, quoted
from lotlens.models.blocks import InputTransform, tree_reduce, map_batches
from lotlens.models.metrics import Confusion, compute_confusion_matrix
from lotlens.models.newton import MAX_ITERATIONS, Penalty, minimize
from lotlens.schema import CLASSES, TARGET

_NO_FOLD = -1
_ROWS_PER_TASK = 20_000

# (input matrix with a trailing column of ones for the intercept, indices into CLASSES, fold numbers)
_Block = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LinearFit:
    """A fitted classifier. ``weights`` has one row per class in ``labels``, with the intercept in the last column."""

    labels: list[str]
    weights: np.ndarray
    objectives: np.ndarray
    n_iterations: np.ndarray

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's decision score for each class in ``labels``."""
        return inputs @ self.weights[:, :-1].T + self.weights[:, -1]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index in ``CLASSES`` of each row's highest-scoring class, breaking ties alphabetically."""
        best_indices = self.scores(inputs)[:, np.argsort(self.labels)].argmax(axis=1)
        return np.array([CLASSES.index(label) for label in sorted(self.labels)])[
            best_indices
        ]


class Examples:
    """Labelled rows, cached on the executors as matrices and unpersisted when the ``with`` block exits.

    ``input_transform`` converts a batch of features to model inputs. If ``n_folds`` is set, the ``fold`` column
    must hold each row's 1-based fold number. ``at_most`` is an upper bound on the row count, used to coalesce
    small inputs into fewer partitions.
    """

    def __init__(
        self,
        features: FeatureTable,
        input_transform: InputTransform,
        at_most: int,
        n_folds: int = 0,
    ):
        def to_block(batch: pa.RecordBatch) -> _Block:
            inputs = np.column_stack([input_transform(batch), np.ones(batch.num_rows)])
            return (
                inputs,
                batch.column("class_no").to_numpy(),
                batch.column("fold").to_numpy(),
            )

        def count_by_fold_and_class(block: _Block) -> np.ndarray:
            _, classes, folds = block
            return np.bincount(
                folds * len(CLASSES) + classes, minlength=zero_counts.size
            ).reshape(zero_counts.shape)

        class_no = case_when(
            (f"{TARGET} = {quoted(label)}", index)
            for index, label in enumerate(CLASSES)
        )
        df = features.rows.selectExpr(
            "features", f"{class_no} AS class_no", "fold" if n_folds else "0 AS fold"
        )
        zero_counts = np.zeros((n_folds + 1, len(CLASSES)), dtype=np.int64)
        self._width = input_transform.width + 1
        self._blocks = map_batches(df.coalesce(at_most // _ROWS_PER_TASK + 1), to_block)
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._counts = tree_reduce(
            self._blocks.map(count_by_fold_and_class), zero_counts
        )

    def __enter__(self) -> "Examples":
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @property
    def class_counts(self) -> np.ndarray:
        """The row count per class, in ``CLASSES`` order."""
        return self._counts.sum(axis=0)

    def fit(self, penalty: Penalty, max_iterations: int = MAX_ITERATIONS) -> LinearFit:
        """Fit a classifier on all rows."""
        return self._fit_without([_NO_FOLD], penalty, max_iterations)[0]

    def evaluate(self, fit: LinearFit) -> Confusion:
        """Compute the confusion matrix of ``fit`` over all rows."""
        counts = self._blocks.map(
            lambda block: compute_confusion_matrix(
                block[1], fit.predict(block[0][:, :-1])
            )
        )
        return Confusion(
            tree_reduce(counts, np.zeros((len(CLASSES), len(CLASSES)), dtype=np.int64))
        )

    def cross_validate(self, penalty: Penalty) -> list[Confusion]:
        """Return each fold's confusion matrix, using a classifier fitted on the other folds."""
        folds = range(1, len(self._counts))
        fits = dict(zip(folds, self._fit_without(folds, penalty, MAX_ITERATIONS)))

        def evaluate_block(block: _Block) -> np.ndarray:
            inputs, classes, row_folds = block
            held_out = ((row_folds == fold, fit) for fold, fit in fits.items())
            return np.stack(
                [
                    compute_confusion_matrix(
                        classes[mask], fit.predict(inputs[mask, :-1])
                    )
                    for mask, fit in held_out
                ]
            )

        return [
            Confusion(counts)
            for counts in tree_reduce(self._blocks.map(evaluate_block), 0)
        ]

    def _fit_without(
        self, held_out: Sequence[int], penalty: Penalty, max_iterations: int
    ) -> list[LinearFit]:
        """Fit one classifier per fold in ``held_out``, excluding that fold's rows."""
        present_classes = np.flatnonzero(self.class_counts)
        if not len(present_classes):
            raise ValueError("there are no labelled rows to fit on")
        problems = []
        train_sizes = []
        for fold in held_out:
            counts = self.class_counts - (0 if fold == _NO_FOLD else self._counts[fold])
            class_weights = counts.sum() / np.maximum(
                np.count_nonzero(counts) * counts, 1
            )
            problems += [
                (fold, class_no, class_weights[class_no])
                for class_no in present_classes
            ]
            train_sizes += [max(counts.sum(), 1)] * len(present_classes)

        def compute_mean_terms(
            problem_indices: np.ndarray, weights: np.ndarray
        ) -> np.ndarray:
            active_problems = [problems[index] for index in problem_indices]
            sums = tree_reduce(
                self._blocks.map(
                    lambda block: _compute_loss_terms(*block, active_problems, weights)
                ),
                0,
            )
            return (
                _expand_hessians(sums, self._width)
                / np.array(train_sizes)[problem_indices, None]
            )

        results = minimize(
            compute_mean_terms, len(problems), self._width, penalty, max_iterations
        )
        labels = [CLASSES[class_no] for class_no in present_classes]
        return [
            LinearFit(labels, *parts)
            for parts in zip(*(np.split(part, len(held_out)) for part in results))
        ]


def _compute_loss_terms(
    inputs: np.ndarray,
    classes: np.ndarray,
    folds: np.ndarray,
    problems: Sequence[tuple[int, int, float]],
    weights: np.ndarray,
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian as one flat row per (held-out fold, class, class weight).

    The Hessian is symmetric, so only its upper triangle is stored.
    """
    upper_indices = np.triu_indices(inputs.shape[1])
    terms = []
    for (fold, class_no, class_weight), scores in zip(problems, weights @ inputs.T):
        signs = np.where(classes == class_no, 1.0, -1.0)
        sample_weights = np.where(classes == class_no, class_weight, 1.0) * (
            folds != fold
        )
        margins = signs * scores
        clipped_hinge = np.clip(1 - margins, 0, 2)
        loss = sample_weights @ np.where(margins < -1, -4 * margins, clipped_hinge**2)
        gradient = (-2 * sample_weights * signs * clipped_hinge) @ inputs
        quadratic_indices = np.flatnonzero(
            (np.abs(margins) <= 1) & (sample_weights > 0)
        )
        weighted_inputs = (
            inputs[quadratic_indices]
            * np.sqrt(2 * sample_weights[quadratic_indices])[:, None]
        )
        terms.append(
            np.concatenate(
                [[loss], gradient, (weighted_inputs.T @ weighted_inputs)[upper_indices]]
            )
        )
    return np.stack(terms)


def _expand_hessians(terms: np.ndarray, width: int) -> np.ndarray:
    """Expand the upper triangle in each row from :func:`_compute_loss_terms` to the full flattened Hessian."""
    rows, columns = np.triu_indices(width)
    hessians = np.empty((len(terms), width, width))
    hessians[:, rows, columns] = hessians[:, columns, rows] = terms[:, width + 1 :]
    return np.column_stack([terms[:, : width + 1], hessians.reshape(len(terms), -1)])
