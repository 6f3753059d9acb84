"""Jobs that train the boosted model and score lots with it."""

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import run_concurrently, memoize
from lotlens.features.table import FeatureBuilder, FeatureTable, load_feature_builder
from lotlens.functions.expressions import aliased, quoted
from lotlens.functions.labels import HAS_AREA, HAS_LABEL
from lotlens.models.boosted import DEFAULT_PARAMS, FAMILY, BoostedModel, TreeDataset
from lotlens.models.importance import (
    importance_shares,
    screen_importance,
    write_importance,
)
from lotlens.models.metrics import Confusion
from lotlens.models.shelf import ModelShelf
from lotlens.models.training import (
    IS_TEST_ROW,
    IS_TRAINING_ROW,
    Training,
    subsample_with_folds,
)
from lotlens.operators.spreading import ensure_parallelism
from lotlens.reporting import log_report
from lotlens.schema import TARGET
from lotlens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from lotlens.storage.workspace import scratch_path, scratch_scope, write_table
from lotlens.tuning.grid import MAX_CANDIDATES, Params, draw_candidates
from lotlens.tuning.search import HyperparameterSearch

logger = logging.getLogger(__name__)

KIND = "boosted"
SUBSAMPLE_SIZE = 300_000

_HOLDOUT_SCORES_DIR = "holdout_scores"


def _search_hyperparameters(
    training: Training,
    registry: ModelShelf,
    family: str,
    features: FeatureTable,
    n_rows: int,
) -> HyperparameterSearch:
    """Set up the hyperparameter search on a subsample. Candidates differing only in ``n_estimators`` share fits."""
    size = min(training.subsample_size or SUBSAMPLE_SIZE, n_rows)
    n_folds = training.n_folds
    seed = training.seed
    n_candidates = training.n_candidates or MAX_CANDIDATES
    get_candidates = memoize(
        lambda: draw_candidates(
            training.search_space, family, DEFAULT_PARAMS, n_candidates, seed
        )
    )
    get_dataset = memoize(
        lambda: TreeDataset(
            subsample_with_folds(features, size, n_folds, seed), size, n_folds, seed
        )
    )
    cv_cache = {}

    def split_params(params: Params) -> tuple[int, Params]:
        base_params = DEFAULT_PARAMS | params
        return int(base_params.pop("n_estimators")), base_params

    def score_candidate(params: Params) -> float:
        n_rounds, base_params = split_params(params)
        rounds = frozenset(
            {
                n_rounds,
                *(
                    n
                    for n, other in map(split_params, get_candidates())
                    if other == base_params
                ),
            }
        )
        run_cv = memoize(lambda: get_dataset().cross_validate(base_params, rounds))
        return training.score(
            cv_cache.setdefault((rounds, *base_params.values()), run_cv)()[n_rounds]
        )

    return registry.search(family, get_candidates, score_candidate, parallelism=2)


def train_boosted_model(
    training: Training, model_dir: str, family: str = FAMILY
) -> tuple[BoostedModel, DataFrame]:
    """Search the ``family`` parameter grid on a subsample, fit on all training rows and save a new model version.

    Returns the model and its scores for all lots, including the ``split`` column.
    """
    spark = training.spark
    registry = ModelShelf(spark, model_dir, KIND)
    scores_path = scratch_path(spark, "scores")
    with scratch_scope(spark), registry.new_version() as version_dir:
        vectors, n_rows = training.split_vectors(version_dir)
        train_vectors = vectors.where(IS_TRAINING_ROW)
        params = training.choose_params(
            _search_hyperparameters(
                training, registry, family, train_vectors.as_arrays(), n_rows
            )
        )
        model = TreeDataset(train_vectors, n_rows, seed=training.seed).fit(params)
        scores, *_ = run_concurrently(
            spark,
            lambda: write_table(
                model.score_vectors(vectors.rows, "row_id", TARGET, "split"),
                scores_path,
            ),
            lambda: model.save(spark, version_dir),
            lambda: write_importance(spark, model.split_counts(), version_dir),
        )
        test_scores = scores.where(IS_TEST_ROW)
        run_concurrently(
            spark,
            lambda: _write_holdout_scores(test_scores, version_dir),
            lambda: logger.info(
                "%s with %s on the test rows: %s",
                family,
                params,
                Confusion.of(test_scores),
            ),
            lambda: log_report(
                logger,
                "importance",
                importance_shares(screen_importance(spark, version_dir)),
            ),
        )
    return model, scores


def _write_holdout_scores(test_scores: DataFrame, version_dir: str) -> None:
    """Write the test scores tagged with the model version, so versions can be evaluated and compared later."""
    model_name = quoted(f"{KIND} {posixpath.basename(version_dir)}")
    cases = test_scores.selectExpr(
        "*", *aliased({"case_id": "row_id", "model_name": model_name, "fold": 0})
    )
    write_table(
        cases.withColumnRenamed(TARGET, "actual").select(
            *TABLE_SCHEMAS[_HOLDOUT_SCORES_DIR]
        ),
        table_path(version_dir, _HOLDOUT_SCORES_DIR),
    )


def read_holdout_scores(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read the test scores from ``version_dir``, with the schema that :mod:`lotlens.evaluation` expects."""
    return read_table(spark, version_dir, _HOLDOUT_SCORES_DIR)


@dataclass(frozen=True)
class Scorer:
    """A saved boosted model and the encoders it was trained with. Supports both batch and streaming input."""

    model: BoostedModel
    builder: FeatureBuilder

    @staticmethod
    def load(
        spark: SparkSession, version_dir: str, sales: DataFrame | None
    ) -> "Scorer":
        """Load the model from ``version_dir`` and aggregate ``sales`` using the feature rules it was trained with."""
        model, builder = run_concurrently(
            spark,
            lambda: BoostedModel.load(spark, version_dir),
            lambda: load_feature_builder(spark, f"{version_dir}/encoders", sales),
        )
        return Scorer(model, builder)

    def score(self, lots: DataFrame) -> DataFrame:
        """Predict class probabilities for lots with a class label and for unlabelled lots with a floor area."""
        keep_cols, predicate = ("row_id",), HAS_AREA
        if TARGET in lots.columns:
            keep_cols = ("row_id", TARGET)
            predicate = f"coalesce({HAS_LABEL}, {HAS_AREA})"
        return self.model.score(
            self.builder.build(ensure_parallelism(lots.where(predicate)), keep_cols),
            *keep_cols,
        )
