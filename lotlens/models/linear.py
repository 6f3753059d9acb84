"""The linear model (standardisation, PCA and a classifier), with persistence and coefficient reports."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotlens.features.table import FeatureTable
from lotlens.functions.expressions import over
from lotlens.models.blocks import slice_batches
from lotlens.models.huber import LinearFit
from lotlens.models.newton import Penalty
from lotlens.models.scaling import Projection
from lotlens.schema import CLASSES
from lotlens.storage import files
from lotlens.storage.reports import create_small_dataframe
from lotlens.tuning.grid import Params


@dataclass(frozen=True)
class LinearFamily:
    """A regularisation type, with its tunable hyperparameters and default L1 ratio."""

    name: str
    tunable: tuple[str, ...]
    l1_ratio: float

    def penalty(self, params: Params) -> Penalty:
        """Build the penalty for the given hyperparameters."""
        return Penalty(params["alpha"], params.get("l1_ratio", self.l1_ratio))


L2, L1, ELASTIC_NET = LINEAR_FAMILIES = (
    LinearFamily("linear_l2", ("alpha",), 0.0),
    LinearFamily("linear_l1", ("alpha",), 1.0),
    LinearFamily("linear_elasticnet", ("alpha", "l1_ratio"), 0.85),
)


@dataclass(frozen=True)
class LinearModel:
    """A classifier fitted on principal component scores."""

    projection: Projection
    fit: LinearFit

    @property
    def coefficients(self) -> np.ndarray:
        """The weights mapped back from the components to the standardised features, one row per class."""
        return self.fit.weights[:, :-1] @ self.projection.components

    def predict(self, features: FeatureTable, *keep: str) -> DataFrame:
        """Return the ``keep`` columns, a score per class (null if unseen in training) and ``predicted``."""
        fit = self.fit
        input_transform = self.projection.inputs

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                inputs = input_transform(batch)
                scored = batch.select(keep)
                scores = dict(zip(fit.labels, map(pa.array, fit.scores(inputs).T)))
                for label in CLASSES:
                    scored = scored.append_column(
                        f"score_{label}",
                        scores.get(label, pa.nulls(len(batch), "double")),
                    )
                yield scored.append_column(
                    "predicted", pa.array(CLASSES).take(fit.predict(inputs))
                )

        df = features.aligned(self.projection.scaler.names, *keep)
        prediction_exprs = [
            *(f"double(NULL) AS score_{label}" for label in CLASSES),
            "string(NULL) AS predicted",
        ]
        return df.mapInArrow(
            predict_batches, df.selectExpr(*keep, *prediction_exprs).schema
        )

    def coefficient_matrix(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients with one row per feature and one column per class."""
        rows = zip(self.projection.scaler.names, *self.coefficients.tolist())
        return create_small_dataframe(
            spark,
            rows,
            {"feature": "string", **dict.fromkeys(self.fit.labels, "double")},
        )

    def ranked_coefficients(self, spark: SparkSession, top_n: int = 20) -> DataFrame:
        """Return one row per class and feature, ranked within each class by absolute coefficient."""
        weights = np.column_stack([self.coefficients, self.fit.weights[:, -1]])
        coefficients_df = build_coefficient_table(
            spark, self.fit, self.projection.scaler.names, weights
        )
        rank_expr = f"row_number() {over(['label'], 'abs(coefficient) DESC, feature')} AS abs_rank"
        ranked_df = coefficients_df.selectExpr(
            "label", "feature", "coefficient", "intercept", rank_expr
        )
        return ranked_df.selectExpr("*", f"abs_rank <= {top_n} AS in_top_{top_n}")

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the projection, which includes the feature list, and the classifier to ``directory``."""
        self.projection.save(spark, directory)
        payload = {
            name: np.asarray(value).tolist() for name, value in vars(self.fit).items()
        }
        files.write_json(spark, f"{directory}/classifier.json", payload)

    @staticmethod
    def load(spark: SparkSession, directory: str) -> "LinearModel":
        """Load the model from ``directory``."""
        payload = files.read_json(spark, f"{directory}/classifier.json")
        fit = LinearFit(
            payload.pop("labels"),
            **{name: np.array(value) for name, value in payload.items()},
        )
        return LinearModel(Projection.load(spark, directory), fit)


def build_coefficient_table(
    spark: SparkSession, fit: LinearFit, names: Sequence[str], weights: np.ndarray
) -> DataFrame:
    """Unpivot ``weights`` to one row per class and feature, with each class's intercept and fit statistics."""
    rows = [
        (label, name, coefficient, row[-1], objective, n_iterations)
        for label, row, objective, n_iterations in zip(
            fit.labels,
            weights.tolist(),
            fit.objectives.tolist(),
            fit.n_iterations.tolist(),
        )
        for name, coefficient in zip(names, row)
    ]
    double_fields = dict.fromkeys(("coefficient", "intercept", "objective"), "double")
    return create_small_dataframe(
        spark,
        rows,
        {
            "label": "string",
            "feature": "string",
            **double_fields,
            "n_iterations": "int",
        },
    )
