"""Gradient-boosted trees using Spark ML.

Spark's GBT classifier is binary. The three classes are ordinal, so two ensembles suffice (Frank and Hall, "A Simple
Approach to Ordinal Classification", 2001): one predicts whether a lot is below the fair band and the other whether
it is above. The fair class gets the remaining probability.
"""

import logging
import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import map_concurrently
from lotlens.features.table import FeatureTable
from lotlens.functions.expressions import case_when, double, quoted
from lotlens.functions.labels import BORDERLINE_CONFIDENCE, CONFIDENCE, PREDICTED
from lotlens.models.metrics import Confusion
from lotlens.models.vectors import VectorTable, with_vector
from lotlens.operators.steps import with_expensive_columns
from lotlens.sampling.draws import SEED
from lotlens.schema import CLASSES, FAIR, OVER, TARGET, UNDER, probability_column
from lotlens.storage import files
from lotlens.tuning.grid import Params

logger = logging.getLogger(__name__)

FAMILY = "boosted"
OUTER_CLASSES = (UNDER, OVER)
DEFAULT_PARAMS = {
    "n_estimators": 100,
    "learning_rate": 0.1,
    "num_leaves": 32,
    "min_child_samples": 20,
    "subsample": 1.0,
    "colsample_bytree": 1.0,
    # Number of quantile bins used to find each feature's split candidates.
    "max_bins": 32,
}

# Spark caches about 700 bytes per row for each ensemble being fitted, and scans that cache for every tree level.
_CACHED_ROWS_PER_CORE = 750_000


def max_concurrent_ensembles(spark: SparkSession, n_rows: int) -> int:
    """Return how many ensembles can be fitted concurrently on ``n_rows`` without evicting each other's cached data."""
    return max(
        spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE // max(n_rows, 1),
        1,
    )


def leaf_limit(params: Params) -> int:
    """Return ``num_leaves`` rounded down to a power of two, since Spark grows trees level by level."""
    return 2 ** int(math.log2((DEFAULT_PARAMS | params)["num_leaves"]))


def _build_classifier(params: Params, seed: int) -> GBTClassifier:
    params = DEFAULT_PARAMS | params
    return GBTClassifier(
        weightCol="weight",
        maxIter=int(params["n_estimators"]),
        stepSize=params["learning_rate"],
        maxDepth=leaf_limit(params).bit_length() - 1,
        maxBins=int(params["max_bins"]),
        minInstancesPerNode=int(params["min_child_samples"]),
        subsamplingRate=params["subsample"],
        featureSubsetStrategy=str(float(params["colsample_bytree"])),
        seed=seed,
    )


@dataclass(frozen=True)
class BoostedModel:
    """One binary ensemble per outer class, trained on the features in ``names``."""

    names: list[str]
    params: Params
    ensembles: dict[str, GBTClassificationModel]

    def score(
        self,
        features: FeatureTable,
        *keep_cols: str,
        borderline: float = BORDERLINE_CONFIDENCE,
    ) -> DataFrame:
        """Return ``keep_cols`` with the class probabilities, ``predicted``, ``confidence`` and ``borderline``."""
        return self.score_vectors(
            with_vector(features.aligned(self.names, *keep_cols)),
            *keep_cols,
            borderline=borderline,
        )

    def score_vectors(
        self, df: DataFrame, *keep_cols: str, borderline: float = BORDERLINE_CONFIDENCE
    ) -> DataFrame:
        """Like :meth:`score`, for a DataFrame that already has a ``features`` vector column."""
        for label, ensemble in self.ensembles.items():
            output_cols = {
                ensemble.probabilityCol: "odds",
                ensemble.rawPredictionCol: "",
                ensemble.predictionCol: "",
            }
            scored_df = ensemble.transform(df, output_cols)
            df = scored_df.withColumn(f"vote_{label}", vector_to_array("odds")[1]).drop(
                "odds"
            )
        raw_probs = {label: f"vote_{label}" for label in OUTER_CLASSES}
        outer_sum = " + ".join(raw_probs.values())
        raw_probs[FAIR] = f"greatest(1 - ({outer_sum}), 0)"
        prob_exprs = {
            probability_column(label): f"{raw_probs[label]} / greatest({outer_sum}, 1)"
            for label in CLASSES
        }
        return with_expensive_columns(df, prob_exprs).selectExpr(
            *keep_cols,
            *prob_exprs,
            f"{PREDICTED} AS predicted",
            f"{CONFIDENCE} AS confidence",
            f"{CONFIDENCE} < {double(borderline)} AS borderline",
        )

    def first_rounds(self, spark: SparkSession, n_rounds: int) -> "BoostedModel":
        """Return the model truncated to ``n_rounds``. This equals a shorter fit, as no round depends on later ones."""

        def truncate(ensemble: GBTClassificationModel) -> GBTClassificationModel:
            java_model, jvm = ensemble._java_obj, spark._jvm
            spark_ml = jvm.org.apache.spark.ml
            trees = spark.sparkContext._gateway.new_array(
                spark_ml.regression.DecisionTreeRegressionModel, n_rounds
            )
            jvm.System.arraycopy(java_model.trees(), 0, trees, 0, n_rounds)
            weights = jvm.java.util.Arrays.copyOf(java_model.treeWeights(), n_rounds)
            return GBTClassificationModel(
                spark_ml.classification.GBTClassificationModel(
                    java_model.uid(), trees, weights
                )
            )

        if n_rounds >= self.params["n_estimators"]:
            return self
        ensembles = {
            label: truncate(ensemble) for label, ensemble in self.ensembles.items()
        }
        return replace(
            self, params=self.params | {"n_estimators": n_rounds}, ensembles=ensembles
        )

    def split_counts(self) -> dict[str, int]:
        """Count the splits on each feature across all trees."""
        counts = Counter()
        for ensemble in self.ensembles.values():
            counts.update(
                map(int, re.findall(r"If \(feature (\d+) ", ensemble.toDebugString))
            )
        return {name: counts[index] for index, name in enumerate(self.names)}

    def save(self, spark: SparkSession, version_dir: str) -> None:
        """Write the ensembles, the ordered feature list and the parameters to ``version_dir``."""
        map_concurrently(
            spark,
            lambda label: self.ensembles[label].save(f"{version_dir}/trees/{label}"),
            self.ensembles,
        )
        metadata = {
            "features": self.names,
            "params": self.params,
            "leaf_limit": leaf_limit(self.params),
        }
        files.write_json(spark, f"{version_dir}/model.json", metadata)

    @staticmethod
    def load(spark: SparkSession, version_dir: str) -> "BoostedModel":
        """Load the model from ``version_dir``."""
        metadata = files.read_json(spark, f"{version_dir}/model.json")
        paths = [f"{version_dir}/trees/{label}" for label in OUTER_CLASSES]
        ensembles = dict(
            zip(
                OUTER_CLASSES,
                map_concurrently(spark, GBTClassificationModel.load, paths),
            )
        )
        return BoostedModel(metadata["features"], metadata["params"], ensembles)


class TreeDataset:
    """Labelled feature vectors, materialized once and reused across fits.

    If ``n_folds`` is set, the ``fold`` column holds each row's 1-based fold. ``at_most`` is an upper bound on the row
    count that keeps small inputs in few tasks. A :class:`VectorTable` is already materialized and is read in place.
    """

    def __init__(
        self,
        features: FeatureTable | VectorTable,
        at_most: int,
        n_folds: int = 0,
        seed: int = SEED,
    ):
        self._spark = features.rows.sparkSession
        self._names = features.names
        self._n_folds = n_folds
        self._seed = seed
        df = features.rows.selectExpr(
            "row_id", "features", TARGET, "fold" if n_folds else "0 AS fold"
        )
        if isinstance(features, FeatureTable):
            df = VectorTable.of_features(
                replace(features, rows=df), at_most, n_folds
            ).rows
        self._rows = df
        self._counts = self._rows.groupBy("fold", TARGET).count().collect()

    def fit(self, params: Params, holdout_fold: int | None = None) -> BoostedModel:
        """Fit with balanced class weights on all rows, excluding ``holdout_fold`` if given."""
        if holdout_fold is None and leaf_limit(params) < params.get("num_leaves", 0):
            logger.warning(
                "whole levels give %d leaves instead of %d",
                leaf_limit(params),
                params["num_leaves"],
            )
        counts = Counter()
        for fold, label, count in self._counts:
            if fold != holdout_fold:
                counts[label] += count
        if not counts:
            raise ValueError("there are no labelled rows to fit on")
        weight = case_when(
            (f"{TARGET} = {quoted(label)}", double(counts.total() / (len(counts) * n)))
            for label, n in counts.items()
        )
        train_df = (
            self._rows
            if holdout_fold is None
            else self._rows.where(f"fold <> {holdout_fold}")
        )

        def fit_class(label: str) -> GBTClassificationModel:
            binary_df = train_df.selectExpr(
                "features",
                f"double({TARGET} = {quoted(label)}) AS label",
                f"{weight} AS weight",
            )
            return _build_classifier(params, self._seed).fit(binary_df)

        parallelism = max_concurrent_ensembles(self._spark, counts.total())
        ensembles = dict(
            zip(
                OUTER_CLASSES,
                map_concurrently(self._spark, fit_class, OUTER_CLASSES, parallelism),
            )
        )
        return BoostedModel(self._names, DEFAULT_PARAMS | params, ensembles)

    def cross_validate(
        self, params: Params, rounds: Collection[int]
    ) -> dict[int, list[Confusion]]:
        """Return per-fold confusion matrices for each round count in ``rounds``. Only the largest count is fitted."""

        def evaluate_fold(fold: int) -> dict[int, Confusion]:
            model = self.fit(params | {"n_estimators": max(rounds)}, fold)
            val_df = self._rows.where(f"fold = {fold}")
            return {
                n: Confusion.of(
                    model.first_rounds(self._spark, n).score_vectors(val_df, TARGET)
                )
                for n in rounds
            }

        fold_results = map_concurrently(
            self._spark, evaluate_fold, range(1, self._n_folds + 1)
        )
        return {
            n_rounds: [result[n_rounds] for result in fold_results]
            for n_rounds in rounds
        }
