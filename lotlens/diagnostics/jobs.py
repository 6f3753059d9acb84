"""The job that runs the six health checks. It reads saved models and trains nothing."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lotlens.concurrency import map_concurrently, memoize
from lotlens.diagnostics.collinearity import (
    MAX_CORRELATION,
    find_collinear_pairs,
    compute_non_sale_moments,
)
from lotlens.diagnostics.data import (
    LOW_COVERAGE_PCT,
    compute_mean_psf_by_label,
    compute_sales_coverage,
)
from lotlens.evaluation.quality import MAX_F1_GAP
from lotlens.features.table import FeatureRules, FeatureTable, load_feature_builder
from lotlens.functions.expressions import columns
from lotlens.functions.labels import BORDERLINE_CONFIDENCE, HAS_LABEL
from lotlens.models import boosted_job, linear_job
from lotlens.models.boosted import BoostedModel
from lotlens.models.importance import (
    LOW_IMPORTANCE_THRESHOLD,
    importance_shares,
    screen_importance,
)
from lotlens.models.linear import L2
from lotlens.models.scaling import Scaler
from lotlens.models.shelf import ModelShelf
from lotlens.operators.spreading import ensure_parallelism
from lotlens.schema import OVER, UNDER
from lotlens.storage.reports import create_small_dataframe, write_csv

logger = logging.getLogger(__name__)

Input = TypeVar("Input")

_REPORT_SCHEMA = {
    "check_name": "string",
    "data_value": "double",
    "model_value": "double",
    "warning": "boolean",
    "details": "string",
}


@dataclass(frozen=True)
class Finding:
    """What a check measured on the data and on the models, and the items behind its verdict."""

    data_value: float | None = None
    model_value: float | None = None
    warning: bool = False
    details: Sequence[str] = ()


@dataclass(frozen=True)
class Thresholds:
    """Where the checks begin to warn, or to list a feature."""

    low_importance: int = LOW_IMPORTANCE_THRESHOLD
    max_f1_gap: float = MAX_F1_GAP
    max_correlation: float = MAX_CORRELATION
    borderline: float = BORDERLINE_CONFIDENCE
    low_coverage_pct: float = LOW_COVERAGE_PCT


class MissingInput(Exception):
    """A check cannot run."""


def _require_input(value: Input | None, description: str) -> Input:
    if value is None:
        raise MissingInput(f"skipped: there is no {description}")
    return value


class HealthChecks:
    """The checks over one labelled table, its sales and a model folder, any of which may be lacking."""

    def __init__(
        self,
        spark: SparkSession,
        labelled: DataFrame | None,
        sales: DataFrame | None,
        model_dir: str,
        thresholds: Thresholds = Thresholds(),
    ):
        self.spark = spark
        self._labelled = labelled
        self._sales = sales
        self._limits = thresholds
        self._features = memoize(self._build_features)
        kinds = (boosted_job.KIND, linear_job.KIND)
        self._versions = {
            kind: ModelShelf(spark, model_dir, kind).latest() for kind in kinds
        }

    @property
    def all(self) -> list[Callable[[], Finding]]:
        """The six checks."""
        return [
            self.importance,
            self.model_gap,
            self.collinearity,
            self.confidence,
            self.label_sanity,
            self.sales,
        ]

    def importance(self) -> Finding:
        """The top features' percentage of the boosted model's splits; warns of features it never uses."""
        screened = screen_importance(
            self.spark, self._version(boosted_job.KIND), self._limits.low_importance
        )
        weak = (
            screened.where("verdict <> 'keep'")
            .orderBy("importance", "feature")
            .collect()
        )
        listed = [f"{row.feature} ({row.importance} splits)" for row in weak]
        has_unused = any(row.importance == 0 for row in weak)
        return Finding(
            None, importance_shares(screened).first().top_pct, has_unused, listed
        )

    def model_gap(self) -> Finding:
        """The spread of the linear models' test macro F1; warns of models far behind the best."""
        models = linear_job.read_comparison(
            self.spark, self._version(linear_job.KIND)
        ).collect()
        gaps = {
            model.model_family: max(other.f1_macro for other in models) - model.f1_macro
            for model in models
        }
        behind = [
            f"{family} trails by {gap:.3f}"
            for family, gap in gaps.items()
            if gap > self._limits.max_f1_gap
        ]
        return Finding(None, max(gaps.values()), bool(behind), behind)

    def collinearity(self) -> Finding:
        """The number of redundant pairs among the linear models' features; warns of any."""
        used = Scaler.load(
            self.spark, f"{self._version(linear_job.KIND)}/{L2.name}"
        ).names
        pairs = find_collinear_pairs(
            compute_non_sale_moments(self._features(), used),
            self._limits.max_correlation,
        )
        listed = [f"{a} ~ {b} ({strength:.3f})" for (a, b), strength in pairs.items()]
        return Finding(float(len(pairs)), None, bool(pairs), listed)

    def confidence(self) -> Finding:
        """The percentage of lots about which the boosted model is unsure; warns of any."""
        model = BoostedModel.load(self.spark, self._version(boosted_job.KIND))
        scores = model.score(self._features(), borderline=self._limits.borderline)
        figures = columns(
            n_lots="count(*)",
            n_unsure="count_if(borderline)",
            confidence="avg(confidence)",
        )
        classes = sorted(scores.groupBy("predicted").agg(*figures).collect())
        listed = [
            f"{label}: mean confidence {confidence:.3f}, {100 * n_unsure / n_lots:.1f}% borderline"
            for label, n_lots, n_unsure, confidence in classes
        ]
        n_lots = sum(row.n_lots for row in classes)
        n_unsure = sum(row.n_unsure for row in classes)
        return Finding(
            None, 100 * n_unsure / n_lots if n_lots else None, n_unsure > 0, listed
        )

    def label_sanity(self) -> Finding:
        """How much more per square foot overvalued lots are assessed than undervalued; warns unless positive."""
        means = dict(compute_mean_psf_by_label(self._lots()).collect())
        lead = means[OVER] - means[UNDER] if OVER in means and UNDER in means else None
        listed = [
            f"{label}: {mean:.2f} per square foot"
            for label, mean in sorted(means.items())
        ]
        return Finding(lead, None, lead is not None and lead <= 0, listed)

    def sales(self) -> Finding:
        """The percentage of lots with a sale and that of splits on sale features; warns of low coverage."""
        version = self._versions[boosted_job.KIND]
        low = self._limits.low_coverage_pct
        rules = (
            FeatureRules.load(self.spark, f"{version}/encoders")
            if version
            else FeatureRules()
        )
        boroughs = sorted(
            compute_sales_coverage(
                self._lots(), _require_input(self._sales, "sales table"), rules.sales
            ).collect()
        )
        match_pct = boroughs[0].overall_match_pct if boroughs else None
        sale_pct = (
            importance_shares(screen_importance(self.spark, version)).first().sale_pct
            if version
            else None
        )
        listed = [
            f"borough {row.boro}: {row.match_pct:.1f}% matched"
            for row in boroughs
            if row.match_pct < low
        ]
        return Finding(
            match_pct, sale_pct, match_pct is not None and match_pct < low, listed
        )

    def _build_features(self) -> FeatureTable:
        """The features that two checks share, from the encoders that were saved with a model."""
        lots = self._lots()
        version = self._versions[boosted_job.KIND] or self._version(linear_job.KIND)
        builder = load_feature_builder(self.spark, f"{version}/encoders", self._sales)
        return builder.build(ensure_parallelism(lots), keep=()).materialized()

    def _lots(self) -> DataFrame:
        return _require_input(self._labelled, "labelled table").where(HAS_LABEL)

    def _version(self, kind: str) -> str:
        return _require_input(self._versions[kind], f"saved {kind} model")


def run_diagnostics(checks: HealthChecks, output: str) -> DataFrame:
    """Run all checks, write their findings as CSV and return them. A check without its input is skipped."""

    def run(check: Callable[[], Finding]) -> tuple:
        try:
            finding = check()
        except MissingInput as reason:
            logger.warning("check %s %s", check.__name__, reason)
            finding = Finding(details=[str(reason)])
        details = "; ".join(finding.details)
        logger.info(
            "check %s: %s. %s",
            check.__name__,
            "WARNING" if finding.warning else "no warning",
            details,
        )
        return (
            check.__name__,
            finding.data_value,
            finding.model_value,
            finding.warning,
            details,
        )

    report = create_small_dataframe(
        checks.spark, map_concurrently(checks.spark, run, checks.all), _REPORT_SCHEMA
    )
    write_csv(report, output)
    return report
