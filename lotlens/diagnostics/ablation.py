"""Feature ablation: measure the effect of dropping unused, collinear or sale features from the boosted model."""

import logging

from pyspark.sql import DataFrame

from lotlens.concurrency import map_concurrently
from lotlens.diagnostics.collinearity import (
    compute_non_sale_moments,
    build_pruning_table,
)
from lotlens.diagnostics.jobs import Thresholds
from lotlens.features.formulas import SALE_FEATURES
from lotlens.functions.labels import HAS_LABEL
from lotlens.models.boosted import OUTER_CLASSES, TreeDataset, max_concurrent_ensembles
from lotlens.models.boosted_job import Scorer
from lotlens.models.metrics import Confusion
from lotlens.models.training import (
    IS_TEST_ROW,
    IS_TRAINING_ROW,
    load_split_sampler,
    split_lots,
)
from lotlens.schema import TARGET
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import scratch_scope

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    "feature_set": "string",
    "dropped": "array<string>",
    "n_features": "int",
    **dict.fromkeys(("n_train", "n_test"), "bigint"),
    **dict.fromkeys(("accuracy", "f1_macro", "f1_loss"), "double"),
}


def ablate_features(
    labelled: DataFrame,
    sales: DataFrame | None,
    version: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return test metrics for the saved boosted model ``version`` and three refits that each drop one feature group.

    The refits reuse the saved model's hyperparameters and train/test split of ``labelled``. Test labels are never used
    for feature selection or training, and the saved model is not modified.
    """
    spark = labelled.sparkSession
    with scratch_scope(spark):
        scorer = Scorer.load(spark, version, sales)
        sampler = load_split_sampler(spark, version)
        names = scorer.model.names
        split_counts = scorer.model.split_counts()
        vectors, n_train = split_lots(
            labelled.where(HAS_LABEL), scorer.builder, sampler
        )

        unused = [name for name in names if not split_counts[name]]
        logger.info("features of zero importance: %s", unused)
        rarely_used = [
            name for name in names if 0 < split_counts[name] < thresholds.low_importance
        ]
        logger.info("features of near-zero importance: %s", rarely_used)
        pruning_table = build_pruning_table(
            spark,
            compute_non_sale_moments(vectors.as_arrays(), names),
            thresholds.max_correlation,
        )
        ablations = {
            "all": [],
            "no_unused": unused if len(unused) < len(names) else [],
            "no_collinear": sorted(
                row.feature for row in pruning_table.collect() if not row.kept
            ),
            "no_sales": [name for name in names if name in SALE_FEATURES],
        }

        def evaluate_ablation(dropped: list[str]) -> Confusion:
            model = scorer.model
            selected_vectors = vectors.aligned(
                [name for name in names if name not in dropped]
            )
            if dropped:
                model = TreeDataset(
                    selected_vectors.where(IS_TRAINING_ROW), n_train, seed=sampler.seed
                ).fit(model.params)
            return Confusion.of(
                model.score_vectors(selected_vectors.where(IS_TEST_ROW).rows, TARGET)
            )

        max_threads = max(
            max_concurrent_ensembles(spark, n_train) // len(OUTER_CLASSES), 1
        )
        confusion_matrices = map_concurrently(
            spark, evaluate_ablation, ablations.values(), max_threads
        )
    baseline_f1 = confusion_matrices[0].f1_macro
    rows = (
        (
            name,
            dropped,
            len(names) - len(dropped),
            n_train,
            cm.n_cases,
            cm.accuracy,
            cm.f1_macro,
            baseline_f1 - cm.f1_macro,
        )
        for (name, dropped), cm in zip(ablations.items(), confusion_matrices)
    )
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)
