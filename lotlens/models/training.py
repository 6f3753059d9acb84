"""Inputs, options and train/test splitting shared by the training jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lotlens.features.jobs import read_features
from lotlens.features.table import (
    FeatureBuilder,
    FeatureRules,
    FeatureTable,
    fit_feature_builder,
    load_feature_builder,
)
from lotlens.functions.labels import HAS_LABEL
from lotlens.models.metrics import Confusion, Scoring, score_folds
from lotlens.models.vectors import VectorTable
from lotlens.operators.spreading import ensure_parallelism
from lotlens.sampling.draws import SEED, SeededSampler
from lotlens.schema import TARGET
from lotlens.sources.tables import read_table
from lotlens.storage import files
from lotlens.storage.workspace import scratch_path
from lotlens.tuning.grid import Params
from lotlens.tuning.search import Retune, HyperparameterSearch

IS_TRAINING_ROW = "split = 'train'"
IS_TEST_ROW = "split = 'test'"
SEARCH_FOLDS = 5


@dataclass(frozen=True)
class Training:
    """Inputs and options for a training job.

    If ``features_dir`` is set, the feature job's output is used instead of ``labelled``, ``sales`` and ``rules``.
    If ``n_candidates`` or ``subsample_size`` is unset, each job uses its own default. Saved scores are not
    comparable across different search options, so force a retune when changing them.
    """

    labelled: DataFrame | None
    sales: DataFrame | None
    search_space: DataFrame
    retune: Retune = Retune.CACHED
    search: bool = True
    seed: int = SEED
    rules: FeatureRules = FeatureRules()
    features_dir: str | None = None
    n_candidates: int | None = None
    n_folds: int = SEARCH_FOLDS
    scoring: Scoring = Scoring.F1_MACRO
    subsample_size: int | None = None

    @staticmethod
    def of_folder(spark: SparkSession, data_dir: str, **options) -> "Training":
        """Create a ``Training`` from the tables in ``data_dir``."""
        tables = (
            read_table(spark, data_dir, name)
            for name in ("labeled_lots", "property_sales", "search_space")
        )
        return Training(*tables, **options)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the input tables."""
        return self.search_space.sparkSession

    def folded_features(self, n_folds: int) -> FeatureTable:
        """Return materialized features for the labelled lots, with a stratified ``fold`` column."""
        features = self._features(scratch_path(self.spark, "encoders"))
        folds_df = (
            SeededSampler(self.seed)
            .folds(features.rows, [n_folds])
            .withColumnRenamed(f"fold_{n_folds}", "fold")
        )
        return replace(features, rows=folds_df).materialized()

    def split_features(self, model_dir: str) -> FeatureTable:
        """Return materialized features with a ``split`` column, saving the encoders and seed with the model."""
        sampler = self._save_draw(model_dir)
        features = self._features(f"{model_dir}/encoders")
        return replace(features, rows=sampler.split(features.rows))

    def split_vectors(self, model_dir: str) -> tuple[VectorTable, int]:
        """Return :meth:`split_features` as checkpointed vectors for tree models, and the training row count."""
        if self.features_dir:
            features = self.split_features(model_dir)
            n_train = features.where(IS_TRAINING_ROW).rows.count()
            return VectorTable.of_features(features, n_train), n_train
        sampler = self._save_draw(model_dir)
        lots = self.labelled.where(HAS_LABEL)
        return split_lots(
            lots,
            fit_feature_builder(lots, self.sales, f"{model_dir}/encoders", self.rules),
            sampler,
        )

    def _save_draw(self, model_dir: str) -> SeededSampler:
        files.write_json(self.spark, f"{model_dir}/split.json", {"seed": self.seed})
        return SeededSampler(self.seed)

    def _features(self, encoder_dir: str) -> FeatureTable:
        if self.features_dir:
            saved_builder = load_feature_builder(
                self.spark, f"{self.features_dir}/encoders", None
            )
            saved_builder.encoders.copy_to(encoder_dir)
            saved_builder.rules.save(self.spark, encoder_dir)
            return read_features(self.spark, self.features_dir).where(HAS_LABEL)
        lots = self.labelled.where(HAS_LABEL)
        builder = fit_feature_builder(lots, self.sales, encoder_dir, self.rules)
        return builder.build(
            ensure_parallelism(lots), keep=("row_id", TARGET)
        ).materialized()

    def score(self, fold_confusions: list[Confusion]) -> float:
        """Return the mean of the scoring metric across a candidate's folds."""
        return float(score_folds(fold_confusions, self.scoring).mean())

    def choose_params(self, search: HyperparameterSearch) -> Params:
        """Return the tuned parameters or, if search is disabled, the lowest-valued candidate (the smallest trees)."""
        if self.search:
            return search.tune(self.retune).kept
        return min(search.draw_candidates(), key=lambda params: sorted(params.items()))


def split_lots(
    lots: DataFrame, builder: FeatureBuilder, sampler: SeededSampler
) -> tuple[VectorTable, int]:
    """Add ``split`` to labelled ``lots`` and return checkpointed vectors for tree models and the training row count."""
    lots = sampler.split(lots)
    n_train = lots.where(IS_TRAINING_ROW).count()
    return VectorTable.of_lots(lots, builder, n_train), n_train


def subsample_with_folds(
    features: FeatureTable, max_rows: int, n_folds: int, seed: int
) -> FeatureTable:
    """Return a stratified subsample of at most ``max_rows`` rows, with fold assignments."""
    return replace(
        features, rows=SeededSampler(seed).subsample(features.rows, max_rows, n_folds)
    )


def load_split_sampler(spark: SparkSession, model_dir: str) -> SeededSampler:
    """Load the sampler that produced the train/test split for the model in ``model_dir``."""
    return SeededSampler(files.read_json(spark, f"{model_dir}/split.json")["seed"])
