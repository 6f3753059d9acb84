"""Standardisation, correlations and PCA, all computed from a single pass over the features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotlens.features.table import FeatureTable
from lotlens.functions.expressions import double
from lotlens.models.blocks import (
    InputTransform,
    as_arrays,
    as_matrix,
    tree_reduce,
    map_batches,
    slice_batches,
)
from lotlens.schema import to_ddl
from lotlens.storage import files
from lotlens.storage.reports import create_small_dataframe

N_COMPONENTS = 60

_PROJECTION_SCHEMA = {
    "scores": "array<double>",
    "kept_norm": "double",
    "full_norm": "double",
}

# Row count, means and co-moments (sums of products of deviations from the means).
_PartialMoments = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations of the features in ``names``. Constant features scale to 0."""

    names: list[str]
    means: np.ndarray
    deviations: np.ndarray

    @property
    def factors(self) -> np.ndarray:
        """The scale factor for each centred feature: 1 / standard deviation, or 0 if the feature is constant."""
        return np.divide(
            1.0,
            self.deviations,
            out=np.zeros(len(self.names)),
            where=self.deviations > 0,
        )

    @property
    def inputs(self) -> InputTransform:
        """The standardisation as a transform that can run on the executors."""
        return InputTransform(self.means, self.factors)

    def scale(self, features: FeatureTable, *keep: str) -> DataFrame:
        """Return the ``keep`` columns and the standardised ``features``."""
        means, factors = (
            f"array({', '.join(map(double, values))})"
            for values in (self.means, self.factors)
        )
        scaled_expr = f"transform(features, (x, at) -> (x - {means}[at]) * {factors}[at]) AS features"
        return features.aligned(self.names, *keep).selectExpr(*keep, scaled_expr)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the scaler to ``directory``."""
        payload = {
            "names": self.names,
            "means": self.means.tolist(),
            "deviations": self.deviations.tolist(),
        }
        files.write_json(spark, f"{directory}/scaler.json", payload)

    @staticmethod
    def load(spark: SparkSession, directory: str) -> "Scaler":
        """Load the scaler from ``directory``."""
        payload = files.read_json(spark, f"{directory}/scaler.json")
        return Scaler(
            payload["names"],
            np.array(payload["means"]),
            np.array(payload["deviations"]),
        )


@dataclass(frozen=True)
class Projection:
    """Standardisation followed by PCA. Each row of ``components`` is one of the top principal components."""

    scaler: Scaler
    components: np.ndarray
    variance_ratios: np.ndarray

    @property
    def inputs(self) -> InputTransform:
        """The projection as a transform that can run on the executors."""
        return replace(self.scaler.inputs, components=self.components)

    def project(self, features: FeatureTable, *keep: str) -> DataFrame:
        """Return the ``keep`` columns, the component ``scores`` and each row's norm after and before projection."""
        standardize = self.scaler.inputs
        components = self.components

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                scaled = standardize(batch)
                scores = scaled @ components.T
                full_norm = np.linalg.norm(scaled, axis=1)
                kept_norm = np.minimum(np.linalg.norm(scores, axis=1), full_norm)
                projection_columns = {
                    "scores": as_arrays(scores),
                    "kept_norm": kept_norm,
                    "full_norm": full_norm,
                }
                yield pa.record_batch(
                    {name: batch.column(name) for name in keep} | projection_columns
                )

        dtypes = dict(features.rows.dtypes)
        schema = {name: dtypes[name] for name in keep} | _PROJECTION_SCHEMA
        return features.aligned(self.scaler.names, *keep).mapInArrow(
            project_batches, to_ddl(schema)
        )

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained variance ratio and the cumulative ratio."""
        cumulative_ratios = np.minimum(self.variance_ratios.cumsum(), 1.0)
        rows = zip(
            range(len(cumulative_ratios)),
            self.variance_ratios.tolist(),
            cumulative_ratios.tolist(),
        )
        schema = {
            "component": "int",
            "explained_variance_ratio": "double",
            "cumulative_ratio": "double",
        }
        return create_small_dataframe(spark, rows, schema)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the scaler and the components to ``directory``."""
        self.scaler.save(spark, directory)
        payload = {
            "components": self.components.tolist(),
            "variance_ratios": self.variance_ratios.tolist(),
        }
        files.write_json(spark, f"{directory}/components.json", payload)

    @staticmethod
    def load(spark: SparkSession, directory: str) -> "Projection":
        """Load the projection from ``directory``."""
        payload = files.read_json(spark, f"{directory}/components.json")
        scaler = Scaler.load(spark, directory)
        return Projection(
            scaler,
            np.array(payload["components"]),
            np.array(payload["variance_ratios"]),
        )


@dataclass(frozen=True)
class Moments:
    """Summary statistics from a single pass over the features. All correlations of a constant feature are 0."""

    n_rows: int
    scaler: Scaler
    correlations: np.ndarray

    def principal_components(self, k: int = N_COMPONENTS) -> Projection:
        """Compute the top ``k`` principal components of the standardised features."""
        variances, eigenvectors = np.linalg.eigh(self.correlations)
        variances = np.maximum(variances[::-1], 0.0)
        components = eigenvectors.T[::-1][:k]
        # An eigenvector's sign is arbitrary; making its largest-magnitude entry positive keeps runs comparable.
        top_loadings = np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
        return Projection(
            self.scaler,
            components * np.sign(top_loadings),
            variances[:k] / (variances.sum() or 1.0),
        )


def measure(features: FeatureTable, names: Sequence[str] | None = None) -> Moments:
    """Compute the moments of the features in ``names``, or of all features by default."""
    names = list(names or features.names)
    zero_value = (0, np.zeros(len(names)), np.zeros((len(names), len(names))))
    partials = map_batches(
        features.aligned(names),
        lambda batch: _compute_partial_moments(as_matrix(batch, len(names))),
    )
    n_rows, means, comoments = tree_reduce(partials, zero_value, _merge)
    covariances = comoments / max(n_rows, 1)
    scaler = Scaler(names, means, np.sqrt(covariances.diagonal()))
    return Moments(
        n_rows, scaler, covariances * np.outer(scaler.factors, scaler.factors)
    )


def _compute_partial_moments(matrix: np.ndarray) -> _PartialMoments:
    # Subtract the first row so that constant features get a standard deviation of exactly 0.
    shifted = matrix - matrix[0]
    shift = shifted.mean(axis=0)
    shifted -= shift
    return len(matrix), matrix[0] + shift, shifted.T @ shifted


def _merge(left: _PartialMoments, right: _PartialMoments) -> _PartialMoments:
    """Merge partial moments using the numerically stable pairwise update of Chan, Golub and LeVeque."""
    n_left, means_left, comoments_left = left
    n_right, means_right, comoments_right = right
    if not n_left or not n_right:
        return left if n_left else right
    n_rows = n_left + n_right
    delta = means_right - means_left
    correction = np.outer(delta, delta) * (n_left * n_right / n_rows)
    return (
        n_rows,
        means_left + delta * (n_right / n_rows),
        comoments_left + comoments_right + correction,
    )
