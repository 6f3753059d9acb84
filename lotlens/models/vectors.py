"""Spark ML feature vectors, checkpointed once with deterministic partitioning and ordering for tree models."""

import math
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from lotlens.features.table import FeatureBuilder, FeatureTable
from lotlens.schema import TARGET
from lotlens.session import get_shuffle_partitions
from lotlens.storage.workspace import checkpoint_reliably

_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 250_000


def with_vector(df: DataFrame) -> DataFrame:
    """Convert the ``features`` column from an array to a Spark ML vector."""
    return df.withColumn("features", array_to_vector("features"))


def _task_count(spark: SparkSession, max_rows: int, n_folds: int = 0) -> int:
    # Folds are fitted concurrently, so each one needs fewer tasks.
    n_tasks = min(
        max_rows // (_MIN_ROWS_PER_TASK * max(n_folds, 1)) + 1,
        get_shuffle_partitions(spark),
    )
    return max(n_tasks, math.ceil(max_rows / _MAX_ROWS_PER_TASK))


def _repartition_and_sort(df: DataFrame, max_rows: int, n_folds: int) -> DataFrame:
    # Spark samples split points by row position, so a seed only reproduces trees if partitioning and order are fixed.
    return df.repartition(
        _task_count(df.sparkSession, max_rows, n_folds), "row_id"
    ).sortWithinPartitions("row_id")


@dataclass(frozen=True)
class VectorTable:
    """Checkpointed rows, partitioned and sorted by ``row_id``. ``names`` labels the ``features`` vector's elements."""

    rows: DataFrame
    names: list[str]

    @staticmethod
    def of_features(
        features: FeatureTable, max_rows: int, n_folds: int = 0
    ) -> "VectorTable":
        """Checkpoint features, partitioned for fitting on up to ``max_rows`` rows so small inputs use few tasks."""
        return VectorTable(
            checkpoint_reliably(
                with_vector(_repartition_and_sort(features.rows, max_rows, n_folds))
            ),
            features.names,
        )

    @staticmethod
    def of_lots(
        lots: DataFrame, builder: FeatureBuilder, max_rows: int
    ) -> "VectorTable":
        """Like :meth:`of_features`, but build the features from lots that have a ``split`` column.

        Lot rows are much smaller than their features, so the shuffle and sort happen before features are computed.
        """
        features = builder.build_arranged(
            lots, ("row_id", TARGET, "split"), _task_count(lots.sparkSession, max_rows)
        )
        return VectorTable(
            checkpoint_reliably(with_vector(features.rows)), features.names
        )

    def where(self, condition: str) -> "VectorTable":
        """Filter rows by ``condition``, preserving partitioning and order."""
        return replace(self, rows=self.rows.where(condition))

    def aligned(self, names: list[str]) -> "VectorTable":
        """Select the features in ``names``, filling missing ones with 0 and preserving partitioning and order."""
        if names == self.names:
            return self
        other_cols = [name for name in self.rows.columns if name != "features"]
        if not set(names) <= set(self.names):
            return VectorTable(
                with_vector(self.as_arrays().aligned(names, *other_cols)), names
            )
        slicer = VectorSlicer(
            inputCol="features",
            outputCol="picked",
            indices=list(map(self.names.index, names)),
        )
        return VectorTable(
            slicer.transform(self.rows).selectExpr(*other_cols, "picked AS features"),
            names,
        )

    def as_arrays(self) -> FeatureTable:
        """Convert the feature vectors to arrays for use outside Spark ML."""
        return FeatureTable(
            self.rows.withColumn("features", vector_to_array("features")), self.names
        )
