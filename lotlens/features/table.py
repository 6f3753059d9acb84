"""Assemble all feature groups into the model input."""

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import run_concurrently
from lotlens.features import formulas
from lotlens.features.encoders import CODE_FEATURES, ENCODER_SOURCE_COLUMNS, Encoders
from lotlens.features.history import History
from lotlens.features.sales import (
    SaleRules,
    repartition_with_sales,
    match_lots_to_sales,
    summarize_sales,
    with_sale_summary,
)
from lotlens.operators.steps import (
    add_ordered_projection_barrier,
    add_projection_barrier,
)
from lotlens.schema import HISTORY_YEARS, TARGET
from lotlens.storage import files
from lotlens.storage.workspace import materialize

logger = logging.getLogger(__name__)

LOT_COLUMNS = ("row_id", "bbl", TARGET)


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame whose ``features`` array column holds one non-null double per entry in ``names``.

    Using one array instead of a column per feature keeps downstream plans, shuffles and generated code small.
    """

    rows: DataFrame
    names: list[str]

    @staticmethod
    def from_columns(
        df: DataFrame, names: Sequence[str], in_order: bool = False
    ) -> "FeatureTable":
        """Assemble feature columns into an array. Set ``in_order`` to preserve row order within partitions."""
        passthrough_cols = [name for name in df.columns if name not in names]
        barrier_df = (
            add_ordered_projection_barrier(df)
            if in_order
            else add_projection_barrier(df)
        )
        assembled_df = barrier_df.selectExpr(
            *passthrough_cols, f"array({', '.join(names)}) AS features"
        )
        return FeatureTable(assembled_df, list(names))

    def where(self, condition: str) -> "FeatureTable":
        """Filter rows by a SQL condition."""
        return replace(self, rows=self.rows.where(condition))

    def materialized(self) -> "FeatureTable":
        """Return a materialized copy to avoid recomputation on repeated reads."""
        return replace(self, rows=materialize(self.rows, "features"))

    def aligned(self, names: Sequence[str], *keep: str) -> DataFrame:
        """Select the ``keep`` columns and align ``features`` to ``names``, filling missing features with 0."""
        if list(names) == self.names:
            return self.rows.selectExpr(*keep, "features")
        if missing := [name for name in names if name not in self.names]:
            logger.warning(
                "the input lacks %d features, which are filled with 0: %s",
                len(missing),
                missing,
            )
        indices = ", ".join(
            str(-1 if name in missing else self.names.index(name)) for name in names
        )
        features_expr = f"transform(array({indices}), at -> coalesce(get(features, at), 0D)) AS features"
        return add_ordered_projection_barrier(self.rows).selectExpr(
            *keep, features_expr
        )


@dataclass(frozen=True)
class FeatureRules:
    """Feature configuration, saved with the encoders to keep training and inference consistent."""

    sales: SaleRules = SaleRules()
    history_years: tuple[int, ...] = HISTORY_YEARS

    def save(self, spark: SparkSession, encoder_dir: str) -> None:
        """Save the rules to ``encoder_dir``."""
        files.write_json(spark, f"{encoder_dir}/rules.json", asdict(self))

    @staticmethod
    def load(spark: SparkSession, encoder_dir: str) -> "FeatureRules":
        """Load the rules from ``encoder_dir``."""
        config = files.read_json(spark, f"{encoder_dir}/rules.json")
        return FeatureRules(
            SaleRules(**config["sales"]), tuple(config["history_years"])
        )


def _get_computable_formulas(history: History, with_sales: bool) -> formulas.Formulas:
    """Return the formulas that do not depend on a missing column."""
    groups = (
        *(
            formulas.structure,
            formulas.snapshot,
            formulas.group_values,
            formulas.yearly_levels,
        ),
        *(
            formulas.yearly_changes,
            formulas.trends,
            formulas.projections,
            formulas.statuses,
        ),
    )
    features = {name: name for name in CODE_FEATURES} | (
        formulas.sales(history) if with_sales else {}
    )
    for group in groups:
        features |= group(history)
    missing = history.absent | {
        derived
        for derived, source in ENCODER_SOURCE_COLUMNS.items()
        if source in history.absent
    }
    return {
        name: formula
        for name, formula in features.items()
        if missing.isdisjoint(re.findall(r"\w+", formula))
    }


def _warn_dropped_features(history: History, with_sales: bool) -> None:
    for column in sorted(history.absent):
        baseline, remaining = (
            _get_computable_formulas(
                History(history.years, frozenset(missing)), with_sales
            )
            for missing in ([], [column])
        )
        logger.warning(
            "there is no column %s, which costs the features %s",
            column,
            sorted(baseline.keys() - remaining),
        )


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds features for batch or streaming lots using fitted encoders, a sale summary and feature rules."""

    encoders: Encoders
    sale_summary: DataFrame | None
    rules: FeatureRules = FeatureRules()

    def build(self, lots: DataFrame, keep: Sequence[str] = LOT_COLUMNS) -> FeatureTable:
        """Build the model input: the ``keep`` columns and an array of all features."""
        df = self.build_columns(lots, keep)
        return FeatureTable.from_columns(df, df.columns[len(keep) :])

    def build_arranged(
        self, lots: DataFrame, keep: Sequence[str], n_partitions: int
    ) -> FeatureTable:
        """Like :meth:`build`, but repartition into ``n_partitions`` and sort within each, both by ``row_id``."""
        df = self.build_columns(lots, keep, n_partitions)
        return FeatureTable.from_columns(df, df.columns[len(keep) :], in_order=True)

    def build_columns(
        self,
        lots: DataFrame,
        keep: Sequence[str] = LOT_COLUMNS,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns followed by one column per feature, with nulls filled with 0.

        Features are sorted by name in code point order. Those that depend on a missing input column are dropped with
        a warning. Each value series uses its available years. Sale features are omitted if there is no sale summary.
        """
        history = History(self.rules.history_years).within(lots.columns)
        with_sales = self.sale_summary is not None
        _warn_dropped_features(history, with_sales)
        # Without barriers, codegen would fuse the scan and joins of these wide rows into a method too large to compile.
        enriched = self.encoders.with_codes(add_projection_barrier(lots))
        enriched = self.encoders.with_group_stats(add_projection_barrier(enriched))
        if with_sales and n_partitions:
            matches = match_lots_to_sales(lots, self.sale_summary)
            enriched = repartition_with_sales(
                enriched, matches, n_partitions
            ).sortWithinPartitions("row_id")
        elif with_sales:
            enriched = with_sale_summary(
                add_projection_barrier(enriched), self.sale_summary
            )
        elif n_partitions:
            enriched = enriched.repartition(
                n_partitions, "row_id"
            ).sortWithinPartitions("row_id")
        features = sorted(_get_computable_formulas(history, with_sales).items())
        return enriched.selectExpr(
            *keep,
            *(
                f"coalesce(double({formula}), 0D) AS {name}"
                for name, formula in features
            ),
        )


def materialize_sale_summary(
    sales: DataFrame | None, rules: SaleRules
) -> DataFrame | None:
    """Compute and materialize the sale summary, or return None if ``sales`` is None."""
    return (
        None
        if sales is None
        else materialize(summarize_sales(sales, rules), "sale-summary")
    )


def fit_feature_builder(
    lots: DataFrame,
    sales: DataFrame | None,
    encoder_dir: str,
    rules: FeatureRules = FeatureRules(),
) -> FeatureBuilder:
    """Fit the encoders on ``lots``, save them and the rules to ``encoder_dir``, and summarize the sales."""
    spark = lots.sparkSession
    rules.save(spark, encoder_dir)
    encoders, summary = run_concurrently(
        spark,
        lambda: Encoders(spark, encoder_dir).fit(lots, History(rules.history_years)),
        lambda: materialize_sale_summary(sales, rules.sales),
    )
    return FeatureBuilder(encoders, summary, rules)


def load_feature_builder(
    spark: SparkSession, encoder_dir: str, sales: DataFrame | None
) -> FeatureBuilder:
    """Load the encoders and rules from ``encoder_dir`` and summarize ``sales`` using those rules."""
    rules = FeatureRules.load(spark, encoder_dir)
    return FeatureBuilder(
        Encoders(spark, encoder_dir),
        materialize_sale_summary(sales, rules.sales),
        rules,
    )
