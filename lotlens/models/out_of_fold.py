"""Out-of-fold predictions of the L2 linear model, with PCA refitted for every fold.

Training fits PCA once for all folds, which causes slight data leakage from each held-out fold. This job is the
stricter check: every lot is predicted by a model that was not trained on it.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotlens.concurrency import map_concurrently
from lotlens.features.table import FeatureTable
from lotlens.models.blocks import InputTransform
from lotlens.models.huber import Examples, LinearFit
from lotlens.models.linear import L2
from lotlens.models.linear_job import KIND
from lotlens.models.newton import Penalty
from lotlens.models.scaling import N_COMPONENTS, measure
from lotlens.models.shelf import ModelShelf
from lotlens.models.training import Training
from lotlens.schema import CLASSES, TARGET
from lotlens.storage.workspace import scratch_scope, write_table
from lotlens.tuning.grid import draw_candidates
from lotlens.tuning.search import Retune

_PREDICTIONS_SCHEMA = (
    f"alpha double, row_id bigint, {TARGET} string, fold int, kept_norm double, predicted string, score double, "
    "is_best boolean"
)


class _Fold:
    """The train/validation split for one fold, with means and components fitted on the training rows only."""

    def __init__(
        self,
        features: FeatureTable,
        scale_factors: np.ndarray,
        fold_no: int,
        stack: ExitStack,
    ):
        train = features.where(f"fold <> {fold_no}")
        validation = features.where(f"fold = {fold_no}")
        moments = measure(train)
        scaled_stddevs = moments.scaler.deviations * scale_factors
        eigenvectors = np.linalg.eigh(
            moments.correlations * np.outer(scaled_stddevs, scaled_stddevs)
        ).eigenvectors
        self.inputs = InputTransform(
            moments.scaler.means,
            scale_factors,
            eigenvectors.T[::-1][:N_COMPONENTS].copy(),
        )
        self.others = stack.enter_context(Examples(train, self.inputs, moments.n_rows))
        self.own = stack.enter_context(
            Examples(validation, self.inputs, moments.n_rows)
        )


def _predict_folds(
    features: FeatureTable,
    transforms: list[InputTransform],
    fits: dict[float, list[LinearFit]],
    scores: dict[float, float],
) -> DataFrame:
    best_alpha = max(scores, key=scores.get)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold_index, input_transform in enumerate(transforms):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold_index + 1)
                projected = input_transform(fold_batch)
                for alpha, fold_fits in fits.items():
                    yield pa.record_batch(
                        {
                            "alpha": pa.repeat(alpha, len(fold_batch)),
                            **{
                                name: fold_batch[name]
                                for name in ("row_id", TARGET, "fold")
                            },
                            "kept_norm": np.linalg.norm(projected, axis=1),
                            "predicted": pa.array(CLASSES).take(
                                fold_fits[fold_index].predict(projected)
                            ),
                            "score": pa.repeat(scores[alpha], len(fold_batch)),
                            "is_best": pa.repeat(alpha == best_alpha, len(fold_batch)),
                        }
                    )

    return features.rows.mapInArrow(predict_batches, _PREDICTIONS_SCHEMA)


def predict_out_of_fold(
    training: Training, model_dir: str, output_path: str
) -> DataFrame:
    """Write and return the out-of-fold prediction for each alpha and lot.

    ``kept_norm`` is the norm of the lot's projection, ``score`` is the alpha's mean score across folds, and ``is_best``
    flags the highest-scoring alpha. The search is resumable and stores its best alpha under a separate key.
    """
    spark = training.spark
    with scratch_scope(spark), ExitStack() as stack:
        features = training.folded_features(training.n_folds)
        scale_factors = measure(features).scaler.factors
        folds = map_concurrently(
            spark,
            lambda i: _Fold(features, scale_factors, i + 1, stack),
            range(training.n_folds),
        )

        @cache
        def fit_folds(alpha: float) -> list[LinearFit]:
            return map_concurrently(
                spark, lambda fold: fold.others.fit(Penalty(alpha)), folds
            )

        @cache
        def score_alpha(alpha: float) -> float:
            pairs = zip(folds, fit_folds(alpha))
            return training.score(
                map_concurrently(
                    spark, lambda pair: pair[0].own.evaluate(pair[1]), pairs
                )
            )

        search = ModelShelf(spark, model_dir, KIND).search(
            f"{L2.name}_out_of_{training.n_folds}_folds_by_{training.scoring}",
            lambda: draw_candidates(
                training.search_space,
                L2.name,
                L2.tunable,
                training.n_candidates,
                training.seed,
            ),
            lambda params: score_alpha(params["alpha"]),
        )
        if training.retune == Retune.FORCE:
            search.log.save(None)
        alphas = [params["alpha"] for params in search.finish().candidates]
        scores = dict(zip(alphas, map_concurrently(spark, score_alpha, alphas)))
        fits = {alpha: fit_folds(alpha) for alpha in alphas}
        return write_table(
            _predict_folds(features, [fold.inputs for fold in folds], fits, scores),
            output_path,
        )
