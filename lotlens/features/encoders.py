"""Lookup tables fitted on the training lots: category codes and group statistics.

They are tables rather than dictionaries because the number of ZIP codes and classes grows with the data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import run_concurrently
from lotlens.features.history import History
from lotlens.functions.expressions import quoted, stack
from lotlens.functions.numeric import sample_stddev, or_zero
from lotlens.operators.joins import join_lookup
from lotlens.operators.quantiles import MEDIAN, exact_quantiles
from lotlens.operators.ranking import with_position
from lotlens.schema import ASSESSED
from lotlens.storage import files

CATEGORICAL_COLUMNS = ("boro", "bldg_class", "zip_code", "zoning")
CODE_FEATURES = tuple(f"{name}_code" for name in CATEGORICAL_COLUMNS)
# Maps each comparison group to its grouping column.
VALUE_GROUPS = {"zip": "zip_code", "bldg_class": "bldg_class"}

# Maps each encoder output column to its source column.
ENCODER_SOURCE_COLUMNS = dict(zip(CODE_FEATURES, CATEGORICAL_COLUMNS)) | {
    f"{group}_stats": key for group, key in VALUE_GROUPS.items()
}

_CODES_SCHEMA = "source string, category string, code int"
_GROUP_STATS_SCHEMA = (
    "source string, category string, mean double, median double, std double"
)


def _category_expr(column: str) -> str:
    return f"coalesce(string({column}), 'Unknown')"


def _unpivot_categories(
    lots: DataFrame, category_exprs: Mapping[str, str], *extra_exprs: str
) -> DataFrame:
    """Unpivot ``category_exprs`` into (``source``, ``category``) rows, skipping missing columns and null categories."""
    rows = [
        (quoted(name), expr)
        for name, expr in category_exprs.items()
        if name in lots.columns
    ]
    stack_expr = stack(["source", "category"], rows or [("''", "string(NULL)")])
    return lots.selectExpr(stack_expr, *extra_exprs).where("category IS NOT NULL")


@dataclass(frozen=True)
class Encoders:
    """Fitted lookup tables stored in ``folder``. Applying them never refits, so new lots get the training codes.

    Missing input columns are skipped. If set, ``stats_folder`` overrides the location of the group statistics.
    """

    spark: SparkSession
    folder: str
    stats_folder: str | None = None

    def fit(self, lots: DataFrame, history: History = History()) -> "Encoders":
        """Fit and save both tables."""
        n_lots = lots.count()
        run_concurrently(
            self.spark,
            lambda: self.fit_codes(lots, n_lots),
            lambda: self.fit_group_stats(lots, n_lots, history),
        )
        return self

    def fit_codes(self, lots: DataFrame, at_most: int | None = None) -> "Encoders":
        """Fit zero-based ordinal codes in code point order and save them, one partition per categorical column."""
        categories = _unpivot_categories(
            lots, {name: _category_expr(name) for name in CATEGORICAL_COLUMNS}
        )
        ranked = with_position(
            categories.distinct(), ["source"], "category", at_most=at_most
        )
        self._save_codes(
            ranked.selectExpr("source", "category", "int(position) AS code")
        )
        return self

    def fit_group_stats(
        self, lots: DataFrame, at_most: int | None = None, history: History = History()
    ) -> "Encoders":
        """Save the mean, median and standard deviation of last year's assessments per ZIP code and building class."""
        amount_expr = (
            history.last(ASSESSED)
            if history.last(ASSESSED) in lots.columns
            else "double(NULL)"
        )
        assessments = _unpivot_categories(
            lots,
            {name: name for name in VALUE_GROUPS.values()},
            f"{amount_expr} AS amount",
        )
        moments = {"mean": "avg(amount)", "std": or_zero(sample_stddev("amount"))}
        stats = exact_quantiles(
            assessments,
            ["source", "category"],
            "amount",
            {"median": MEDIAN},
            moments,
            at_most,
        )
        self._save_stats(stats)
        return self

    def copy_to(self, output_dir: str) -> None:
        """Copy both tables to ``output_dir``."""
        target = Encoders(self.spark, output_dir)
        run_concurrently(
            self.spark,
            lambda: target._save_codes(self._codes()),
            lambda: target._save_stats(self._stats()),
        )

    def with_codes(self, lots: DataFrame) -> DataFrame:
        """Add ``CODE_FEATURES``; categories not seen during fitting are encoded as null."""
        codes = self._codes()
        for name, feature in zip(CATEGORICAL_COLUMNS, CODE_FEATURES):
            if name in lots.columns:
                lookup = codes.where(f"source = {quoted(name)}").selectExpr(
                    "category", f"code AS {feature}"
                )
                lots = join_lookup(lots, lookup, {"category": _category_expr(name)})
        return lots

    def with_group_stats(self, lots: DataFrame) -> DataFrame:
        """Add the struct ``<group>_stats`` for each of ``VALUE_GROUPS``; null for a null or unseen group."""
        stats = self._stats()
        for group, name in VALUE_GROUPS.items():
            if name in lots.columns:
                lookup = stats.where(f"source = {quoted(name)}")
                lookup = lookup.selectExpr(
                    "category", f"struct(mean, median, std) AS {group}_stats"
                )
                lots = join_lookup(lots, lookup, {"category": name})
        return lots

    def _codes(self) -> DataFrame:
        return self.spark.read.schema(_CODES_SCHEMA).parquet(self._codes_path)

    def _stats(self) -> DataFrame:
        return self.spark.read.schema(_GROUP_STATS_SCHEMA).parquet(self._stats_path)

    def _save_codes(self, codes: DataFrame) -> None:
        files.create_overwrite_writer(codes, self._codes_path).partitionBy(
            "source"
        ).parquet(self._codes_path)

    def _save_stats(self, stats: DataFrame) -> None:
        files.create_overwrite_writer(stats, self._stats_path).parquet(self._stats_path)

    @property
    def _codes_path(self) -> str:
        return f"{self.folder}/codes"

    @property
    def _stats_path(self) -> str:
        return f"{self.stats_folder or self.folder}/group_stats"
