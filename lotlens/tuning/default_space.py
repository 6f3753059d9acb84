"""The default hyperparameter search space for training."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.tables import TABLE_SCHEMAS
from lotlens.storage.reports import create_small_dataframe

# Inputs are standardised and Newton's method solves every fit exactly, so the score changes slowly with
# regularization strength and a log-spaced grid with a factor of eight is fine enough.
_REGULARIZATION_STRENGTHS = tuple(8.0**-power for power in range(1, 5))
DEFAULT_GRIDS = {
    "linear_l2": {"alpha": _REGULARIZATION_STRENGTHS},
    "linear_l1": {"alpha": _REGULARIZATION_STRENGTHS},
    "linear_elasticnet": {
        "alpha": _REGULARIZATION_STRENGTHS,
        "l1_ratio": (1 / 3, 2 / 3),
    },
    # Spark runs one job per tree level, so few boosting rounds with a high learning rate are most cost-effective.
    # All n_estimators values share a single fit.
    "boosted": {
        "n_estimators": (15, 30, 45),
        "learning_rate": (0.25,),
        "num_leaves": (16, 32),
    },
}


def default_search_space(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_GRIDS`` as a DataFrame with the ``search_space`` schema."""
    rows = (
        (family, param, float(value))
        for family, grid in DEFAULT_GRIDS.items()
        for param, values in grid.items()
        for value in values
    )
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["search_space"])
