"""Detect and prune collinear features. The analysis scales with the number of features, not the number of lots."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lotlens.features.formulas import SALE_FEATURES
from lotlens.features.table import FeatureTable, fit_feature_builder
from lotlens.models.scaling import Moments, measure
from lotlens.operators.spreading import ensure_parallelism
from lotlens.storage.reports import create_small_dataframe
from lotlens.storage.workspace import scratch_path

MAX_CORRELATION = 0.97


def compute_lot_feature_moments(lots: DataFrame) -> Moments:
    """Build the non-sale features for ``lots`` and compute their moments."""
    builder = fit_feature_builder(
        lots, None, scratch_path(lots.sparkSession, "encoders")
    )
    return measure(builder.build(ensure_parallelism(lots), keep=()))


def compute_non_sale_moments(
    features: FeatureTable, model_features: Sequence[str]
) -> Moments:
    """Compute the moments of the table's non-sale features that are listed in ``model_features``."""
    return measure(
        features,
        [
            name
            for name in features.names
            if name in model_features and name not in SALE_FEATURES
        ],
    )


def find_collinear_pairs(
    moments: Moments, threshold: float = MAX_CORRELATION
) -> dict[tuple[str, str], float]:
    """Return the absolute correlations above ``threshold``, keyed by feature pair with the earlier feature first."""
    names = moments.scaler.names
    abs_corr = np.minimum(np.abs(moments.correlations), 1.0)
    return {
        (names[i], names[j]): float(abs_corr[i, j])
        for i, j in np.argwhere(np.triu(abs_corr, 1) > threshold)
    }


def build_collinear_pairs_table(
    spark: SparkSession, moments: Moments, threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Return the collinear feature pairs as a DataFrame."""
    rows = [
        (*pair, abs_corr)
        for pair, abs_corr in find_collinear_pairs(moments, threshold).items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        {"feature_a": "string", "feature_b": "string", "abs_correlation": "double"},
    )


def build_pruning_table(
    spark: SparkSession, moments: Moments, threshold: float = MAX_CORRELATION
) -> DataFrame:
    """Greedily prune features in order, marking each as kept unless it is collinear with one already kept."""
    pairs = find_collinear_pairs(moments, threshold)
    selected_features = []
    rows = []
    for name in moments.scaler.names:
        replacement = next(
            (
                candidate
                for candidate in selected_features
                if (candidate, name) in pairs
            ),
            None,
        )
        if replacement is None:
            selected_features.append(name)
        rows.append(
            (name, replacement is None, replacement, pairs.get((replacement, name)))
        )
    schema = {
        "feature": "string",
        "kept": "boolean",
        "replaced_by": "string",
        "abs_correlation": "double",
    }
    return create_small_dataframe(spark, rows, schema)
