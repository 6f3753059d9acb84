"""Forecast next year's labels with a saved model by shifting its history window forward one year."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame

from lotlens.concurrency import run_concurrently
from lotlens.features.encoders import Encoders
from lotlens.features.history import History, with_base_year_as_history
from lotlens.features.table import (
    FeatureBuilder,
    FeatureRules,
    FeatureTable,
    materialize_sale_summary,
)
from lotlens.functions.labels import BORDERLINE_CONFIDENCE, HAS_LABEL
from lotlens.models.boosted import BoostedModel
from lotlens.operators.spreading import ensure_parallelism
from lotlens.schema import TARGET
from lotlens.storage.workspace import scratch_path


def forecast_labels(
    labelled_lots: DataFrame,
    sales: DataFrame | None,
    version_dir: str,
    history_years: tuple[int, ...] | None = None,
    cutoff_year: int | None = None,
    borderline: float = BORDERLINE_CONFIDENCE,
) -> DataFrame:
    """Return each labelled lot's ``features`` over a shifted window and the boosted model's class probabilities.

    The current values and label are treated as an extra history year. By default the window and sales cutoff are one
    year later than those saved in ``version_dir``, and each feature is mapped to its training-time name. The model's
    category encodings are reused; group statistics are refitted on the window's last year. Saved files are unchanged.
    """
    spark = labelled_lots.sparkSession
    encoders_dir = f"{version_dir}/encoders"
    saved_rules = FeatureRules.load(spark, encoders_dir)
    years = history_years or tuple(year + 1 for year in saved_rules.history_years)
    shift = years[-1] - saved_rules.history_years[-1]
    rules = FeatureRules(
        replace(
            saved_rules.sales,
            cutoff_year=cutoff_year or saved_rules.sales.cutoff_year + shift,
        ),
        years,
    )

    lots = with_base_year_as_history(labelled_lots.where(HAS_LABEL))
    encoders = Encoders(
        spark, encoders_dir, stats_folder=scratch_path(spark, "group-stats")
    )
    model, sale_summary, _ = run_concurrently(
        spark,
        lambda: BoostedModel.load(spark, version_dir),
        lambda: materialize_sale_summary(sales, rules.sales),
        lambda: encoders.fit_group_stats(lots, lots.count(), History(years)),
    )
    shifted = FeatureBuilder(encoders, sale_summary, rules).build(
        ensure_parallelism(lots), keep=("row_id", TARGET)
    )
    training_names = [
        re.sub(r"\d{4}$", lambda match: str(int(match[0]) - shift), name)
        for name in shifted.names
    ]
    features = FeatureTable(
        shifted.rows.selectExpr("*", "features AS shown"), training_names
    )
    scores = model.score(features, "row_id", TARGET, "shown", borderline=borderline)
    return scores.withColumnRenamed("shown", "features")
