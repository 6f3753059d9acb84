"""Job that writes the feature table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from lotlens.features.table import (
    LOT_COLUMNS,
    FeatureRules,
    FeatureTable,
    fit_feature_builder,
)
from lotlens.functions.expressions import columns, quoted
from lotlens.functions.labels import HAS_LABEL
from lotlens.operators.spreading import ensure_parallelism
from lotlens.schema import CLASSES, TARGET, UNKNOWN
from lotlens.storage import files
from lotlens.storage.workspace import write_table

logger = logging.getLogger(__name__)


def write_features(
    labelled_lots: DataFrame,
    sales: DataFrame | None,
    output_dir: str,
    passthrough_columns: Sequence[str] = LOT_COLUMNS,
    rules: FeatureRules = FeatureRules(),
    keep_unknown: bool = False,
) -> FeatureTable:
    """Write and return features for lots with a known class, or for all lots if ``keep_unknown`` is set.

    Writes the Parquet table ``table``, the ordered feature list ``features.json`` and ``encoders`` to ``output_dir``.
    """
    if sales is None:
        logger.warning("there are no sales, so the sale features are left out")
    lots = labelled_lots if keep_unknown else labelled_lots.where(HAS_LABEL)
    builder = fit_feature_builder(lots, sales, f"{output_dir}/encoders", rules)
    label_counts = {
        label: f"count_if({TARGET} = {quoted(label)})" for label in (*CLASSES, UNKNOWN)
    }
    metrics = (
        label_counts
        if sales is None
        else {**label_counts, "match_pct": "100 * avg(has_recent_sale)"}
    )
    observation = Observation()
    features = builder.build_columns(
        ensure_parallelism(lots), passthrough_columns
    ).observe(observation, *columns(**metrics))
    saved_features = write_table(features, f"{output_dir}/table")
    feature_names = saved_features.columns[len(passthrough_columns) :]
    files.write_json(
        labelled_lots.sparkSession, f"{output_dir}/features.json", feature_names
    )
    logger.info(
        "lots: %s",
        ", ".join(f"{name}={value}" for name, value in observation.get.items()),
    )
    return FeatureTable.from_columns(saved_features, feature_names)


def read_features(spark: SparkSession, features_dir: str) -> FeatureTable:
    """Read the feature table written by :func:`write_features`."""
    feature_names = files.read_json(spark, f"{features_dir}/features.json")
    return FeatureTable.from_columns(
        spark.read.parquet(f"{features_dir}/table"), feature_names
    )
