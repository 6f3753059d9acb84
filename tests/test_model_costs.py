"""Tests for limits on disk, network and memory usage during model training and scoring."""

import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lotlens.diagnostics.queries import feature_ablation
from lotlens.features.table import FeatureTable, fit_feature_builder
from lotlens.models import queries, saved
from lotlens.models.blocks import InputTransform, as_arrays, tree_reduce, map_batches
from lotlens.models.boosted import max_concurrent_ensembles
from lotlens.models.boosted_job import train_boosted_model
from lotlens.models.huber import Examples
from lotlens.models.newton import Penalty
from lotlens.models.scaling import Projection, Scaler
from lotlens.models.shelf import MODEL_HOME_SETTING
from lotlens.models.training import Training
from lotlens.models.vectors import VectorTable
from lotlens.sampling.draws import SeededSampler
from lotlens.schema import HISTORY_COLUMNS, TARGET
from lotlens.sources.tables import read_table, table_path
from tests.rows import make_labelled_lot
from tests.support import measured_work, settings, make_table, write_tables

N_LOTS = 6_000
FEATURE_BYTES = N_LOTS * 138 * 8
ROUND_ROBIN_LABEL_EXPR = (
    "element_at(array('undervalued', 'fairly_valued', 'overvalued'), int(id % 3) + 1)"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic lots with poorly compressible values, a few sales, and a search grid with one small model."""
    folder = tmp_path_factory.mktemp("costs")
    column_exprs = {
        name: f"double(pmod(hash(id, '{name}'), 500000) + 500000)"
        for name in (*HISTORY_COLUMNS, "gross_sqft")
    }
    column_exprs |= {
        "row_id": "id",
        "bbl": "string(id)",
        TARGET: ROUND_ROBIN_LABEL_EXPR,
    }
    template_df = make_table(spark, "labeled_lots", [make_labelled_lot(1)])
    lots_df = spark.range(N_LOTS).crossJoin(template_df)
    lots_df = lots_df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in template_df.columns)
    )
    lots_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        table_path(folder, "labeled_lots")
    )
    sales = [
        {"bbl": str(i), "sale_price": 100_000.0 + i, "sale_year": 2020}
        for i in range(0, N_LOTS, 50)
    ]
    grid = {"n_estimators": 1.0, "learning_rate": 0.3, "num_leaves": 2.0}
    search_space = [
        {"model_family": "boosted", "param": name, "param_value": value}
        for name, value in grid.items()
    ]
    return write_tables(spark, folder, property_sales=sales, search_space=search_space)


@pytest.fixture(scope="module")
def builder(spark, folder):
    lots_df, sales_df = (
        read_table(spark, folder, name) for name in ("labeled_lots", "property_sales")
    )
    return fit_feature_builder(lots_df, sales_df, f"{folder}/encoders")


def test_repartitioning_lots_shuffles_less_than_repartitioning_features(
    spark, folder, builder
):
    lots_df = SeededSampler().split(read_table(spark, folder, "labeled_lots"))
    with measured_work(spark) as lot_metrics:
        actual = VectorTable.of_lots(lots_df, builder, N_LOTS)
    with measured_work(spark) as feature_metrics:
        expected = VectorTable.of_features(
            builder.build(lots_df, ("row_id", TARGET, "split")), N_LOTS
        )
    actual_rows, expected_rows = (
        table.rows.selectExpr("spark_partition_id()", "*").collect()
        for table in (actual, expected)
    )
    assert (
        actual.names == expected.names
        and len(actual_rows) == N_LOTS
        and actual_rows == expected_rows
    )
    assert lot_metrics.bytes_shuffled < feature_metrics.bytes_shuffled / 2


def test_sort_merge_join_with_sale_summary_does_not_reshuffle_lots(
    spark, folder, builder
):
    lots_df = SeededSampler().split(read_table(spark, folder, "labeled_lots"))
    with measured_work(spark) as broadcast_metrics:
        expected = VectorTable.of_lots(lots_df, builder, N_LOTS)
    with measured_work(spark) as sort_merge_metrics:
        actual = VectorTable.of_lots(
            lots_df,
            replace(builder, sale_summary=builder.sale_summary.hint("merge")),
            N_LOTS,
        )
    actual_rows, expected_rows = (
        table.rows.selectExpr("spark_partition_id()", "*").collect()
        for table in (actual, expected)
    )
    assert len(actual_rows) == N_LOTS and actual_rows == expected_rows
    assert (
        broadcast_metrics.bytes_shuffled
        < sort_merge_metrics.bytes_shuffled
        < 1.25 * broadcast_metrics.bytes_shuffled
    )


@pytest.mark.parametrize("with_sales", [True, False])
def test_build_arranged_preserves_features_with_duplicate_or_null_keys(
    spark, builder, with_sales
):
    keys = [
        (1, "50"),
        (1, "50"),
        (1, "100"),
        (1, "7"),
        (2, " 50 "),
        (3, None),
        (None, "150"),
        (None, "7"),
    ]
    lots_df = make_table(
        spark,
        "labeled_lots",
        [make_labelled_lot(1) | {"row_id": row_id, "bbl": bbl} for row_id, bbl in keys],
    )
    builder = builder if with_sales else replace(builder, sale_summary=None)
    actual = builder.build_arranged(lots_df, ("row_id", "bbl"), 3)
    expected = builder.build(lots_df, ("row_id", "bbl"))
    rows = sorted(actual.rows.collect(), key=repr)
    assert actual.names == expected.names and rows == sorted(
        expected.rows.collect(), key=repr
    )
    assert len({tuple(row.features) for row in rows}) == (4 if with_sales else 1)


def test_importance_screen_does_not_write_feature_table(spark, folder, tmp_path):
    with settings(spark, {MODEL_HOME_SETTING: tmp_path}), measured_work(
        spark
    ) as metrics:
        importances = queries.boosted_importance_screen(spark, folder).collect()
    assert len(importances) == 138 and sum(row.importance for row in importances) == 2
    assert metrics.bytes_written < FEATURE_BYTES / 8


def make_synthetic_features(spark, n_rows, n_features):
    """Build a single-partition table of labelled synthetic features."""
    features_expr = (
        f"transform(sequence(1, {n_features}), at -> hash(id, at) / 2e9) AS features"
    )
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS row_id", features_expr, f"{ROUND_ROBIN_LABEL_EXPR} AS {TARGET}"
    )
    return FeatureTable(df, [f"x{i}" for i in range(n_features)])


def test_tree_reduce_merges_partial_sums_in_order_on_executors(spark):
    partials = spark.sparkContext.parallelize(range(20), 24).map(
        lambda i: ([i], np.full(50_000, i))
    )
    with measured_work(spark) as metrics:
        order, total = tree_reduce(
            partials,
            ([], 0),
            lambda left, right: (left[0] + right[0], left[1] + right[1]),
        )
    assert order == list(range(20)) and (total == sum(order)).all()
    assert metrics.bytes_returned < 2 * total.nbytes


def test_linear_fit_collects_only_half_of_each_hessian(spark):
    with Examples(
        make_synthetic_features(spark, 600, 100),
        InputTransform(np.zeros(100), np.ones(100)),
        600,
    ) as examples:
        with measured_work(spark) as metrics:
            fit = examples.fit(Penalty(0.01))
    assert metrics.bytes_returned < 0.6 * fit.n_iterations.sum() * 101**2 * 8


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_feature_codegen_stays_within_jit_method_size_limit(
    spark, folder, builder, broadcast_limit, capsys
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        features_df = builder.build(read_table(spark, folder, "labeled_lots")).rows
        assert len(features_df.collect()) == N_LOTS
        features_df.explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_ablation_refits_do_not_write_feature_table(spark, folder):
    saved.get_or_train_boosted_version(spark, folder)
    with measured_work(spark) as metrics:
        rows = feature_ablation(spark, folder).collect()
    assert [row.n_train + row.n_test for row in rows] == [N_LOTS] * 4 and all(
        row.dropped for row in rows[1:]
    )
    assert metrics.bytes_written < FEATURE_BYTES / 8


@pytest.mark.parametrize("names", [["x2", "x0"], ["x1", "lacking"]])
def test_selecting_features_from_stored_vectors_does_not_shuffle(spark, names):
    features = make_synthetic_features(spark, 30, 3)
    vectors = VectorTable.of_features(features, 30)
    with measured_work(spark) as metrics:
        actual = (
            vectors.aligned(names)
            .as_arrays()
            .rows.select("row_id", "features")
            .collect()
        )
    assert (
        actual == features.aligned(names, "row_id").collect()
        and metrics.n_shuffled == 0
    )


def test_ensembles_are_fitted_concurrently_only_for_small_inputs(spark):
    assert (
        max_concurrent_ensembles(spark, N_LOTS) >= 8
        and max_concurrent_ensembles(spark, 10**10) == 1
    )


def test_large_partition_is_processed_in_small_batches(spark):
    id_batches = map_batches(
        make_synthetic_features(spark, 12_345, 2).rows,
        lambda batch: batch["row_id"].to_pylist(),
    ).collect()
    assert (
        sum(id_batches, []) == list(range(12_345))
        and max(map(len, id_batches)) <= 2_000
    )


def test_projection_peak_memory_is_below_batch_size(spark, monkeypatch):
    features = make_synthetic_features(spark, 1, 138)
    matrix = np.random.default_rng(0).normal(size=(10_000, 138))
    projection = Projection(
        Scaler(features.names, np.zeros(138), np.ones(138)),
        np.eye(138)[:60],
        np.ones(60),
    )
    monkeypatch.setattr(
        type(features.rows), "mapInArrow", lambda df, func, schema: func
    )
    project_batches = projection.project(features)
    batch = pa.record_batch({"features": as_arrays(matrix)})
    tracemalloc.start()
    try:
        norms = [
            projected["kept_norm"].to_numpy()
            for projected in project_batches(iter([batch]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        np.concatenate(norms), np.linalg.norm(matrix[:, :60], axis=1)
    )
    assert peak_bytes < matrix.nbytes


def test_boosted_search_does_not_write_subsample_table(spark, folder, tmp_path):
    with measured_work(spark) as metrics:
        _, scores_df = train_boosted_model(
            Training.of_folder(spark, folder, n_folds=2), str(tmp_path)
        )
    assert scores_df.count() == N_LOTS and metrics.bytes_written < FEATURE_BYTES / 8
