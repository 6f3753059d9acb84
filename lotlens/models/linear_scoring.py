"""Batch scoring job for the saved linear models."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from lotlens.concurrency import map_concurrently
from lotlens.features.table import load_feature_builder
from lotlens.functions.expressions import quoted
from lotlens.functions.labels import HAS_LABEL
from lotlens.models.linear import LINEAR_FAMILIES, LinearFamily, LinearModel
from lotlens.models.metrics import Confusion
from lotlens.models.training import IS_TEST_ROW, load_split_sampler
from lotlens.operators.spreading import ensure_parallelism
from lotlens.schema import TARGET
from lotlens.storage.reports import write_csv
from lotlens.storage.workspace import scratch_scope, write_table


def score_with_linear_models(
    lots_df: DataFrame, sales_df: DataFrame | None, version_dir: str, output_dir: str
) -> DataFrame:
    """Score every lot, without refitting, with each model in ``version_dir``, a version trained on ``lots_df``.

    The ``split`` column marks each lot as 'train', 'test' or 'unlabelled'. Writes the ``scores`` table to
    ``output_dir`` and returns it. Also writes one CSV per family with per-class test metrics and confusion counts.
    """
    spark = lots_df.sparkSession
    with scratch_scope(spark):
        builder = load_feature_builder(spark, f"{version_dir}/encoders", sales_df)
        features = builder.build(
            ensure_parallelism(lots_df), keep=("row_id", TARGET)
        ).materialized()
        split_df = load_split_sampler(spark, version_dir).split(features.rows)
        split_df = split_df.selectExpr(
            "row_id",
            TARGET,
            f"IF({HAS_LABEL}, split, 'unlabelled') AS split",
            "features",
        )

        def score_family(family: LinearFamily) -> DataFrame:
            model = LinearModel.load(spark, f"{version_dir}/{family.name}")
            predictions_df = model.predict(
                replace(features, rows=split_df), "row_id", TARGET, "split"
            )
            return predictions_df.selectExpr(
                f"{quoted(family.name)} AS model_family", "*"
            )

        scores_df = write_table(
            reduce(DataFrame.union, map(score_family, LINEAR_FAMILIES)),
            f"{output_dir}/scores",
        )

    def write_class_report(family: LinearFamily) -> None:
        confusion = Confusion.of(
            scores_df.where(f"model_family = {quoted(family.name)} AND {IS_TEST_ROW}")
        )
        write_csv(confusion.class_report(spark), f"{output_dir}/{family.name}.csv")

    map_concurrently(spark, write_class_report, LINEAR_FAMILIES)
    return scores_df
