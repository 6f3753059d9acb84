"""Tests for training, persisting and scoring with the boosted model."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotlens.diagnostics.queries import feature_ablation
from lotlens.features.formulas import SALE_FEATURES
from lotlens.features.jobs import write_features
from lotlens.features.table import FeatureTable
from lotlens.models import queries, saved
from lotlens.models.boosted import BoostedModel, TreeDataset
from lotlens.models.boosted_job import Scorer
from lotlens.models.shelf import ModelShelf, get_model_dir
from lotlens.sampling.queries import stratified_split
from lotlens.schema import CLASSES, FLAG_COLUMNS, HISTORY_COLUMNS, TARGET, VALUE_SERIES
from lotlens.sources.tables import read_known_lots, read_table
from lotlens.storage.reports import create_small_dataframe
from lotlens.streaming.arrivals import read_file_stream
from lotlens.streaming.lots import ScoringStream
from lotlens.streaming.queries import scoring_stream
from tests.rows import make_labelled_lot
from tests.stream_costs import N_STORED, measure_batch_cost, replicate_row
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_file_mtimes,
    macro_f1,
    read_csv_folder,
    write_tables,
)


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return collect_by_key(queries.boosted_model_train(spark, data_dir), "row_id")


@pytest.fixture(scope="module")
def scores(spark, data_dir, trained):
    return queries.batch_scoring(spark, data_dir).collect()


def test_holdout_f1_beats_prior_year_baseline(spark, data_dir, trained):
    assert_same_rows(
        [row[:3] for row in trained.values()],
        stratified_split(spark, data_dir).collect(),
    )
    lots = collect_by_key(read_known_lots(spark, data_dir), "row_id")
    holdout = [row for row in trained.values() if row.split == "test"]
    baseline = [
        next(
            (label for label in CLASSES if lots[row.row_id][f"{label}_2025"]),
            "fairly_valued",
        )
        for row in holdout
    ]
    actual = [row[TARGET] for row in holdout]
    assert macro_f1(actual, (row.predicted for row in holdout)) > max(
        0.7, macro_f1(actual, baseline)
    )


def test_class_report_matches_holdout_confusion_matrix(spark, data_dir, trained):
    confusion = Counter(
        (row[TARGET], row.predicted) for row in trained.values() if row.split == "test"
    )
    report = collect_by_key(queries.boosted_class_report(spark, data_dir), "label")
    assert all(
        report[actual][f"as_{label}"] == confusion[actual, label]
        for actual in CLASSES
        for label in CLASSES
    )
    assert sum(row.f1 for row in report.values()) / 3 == pytest.approx(
        macro_f1(*zip(*confusion.elements()))
    )


def test_selected_hyperparameters_are_persisted_and_applied(spark, data_dir, trained):
    (selected_params,) = {row[4:] for row in trained.values()}
    stored = ModelShelf(spark, get_model_dir(spark, data_dir), "boosted").params.get(
        "boosted"
    )
    assert selected_params == (
        stored["n_estimators"],
        stored["learning_rate"],
        stored["num_leaves"],
    )
    for ensemble in BoostedModel.load(
        spark, saved.get_or_train_boosted_version(spark, data_dir)
    ).ensembles.values():
        assert (
            len(ensemble.trees) == selected_params[0]
            and max(tree.numNodes for tree in ensemble.trees) < 2 * selected_params[2]
        )


def test_reloaded_model_reproduces_predictions(trained, scores):
    assert {row.row_id: row.predicted for row in scores} == {
        key: row.predicted for key, row in trained.items()
    }
    for row in scores:
        probabilities = {label: row[f"p_{label}"] for label in sorted(CLASSES)}
        assert (
            sum(probabilities.values()) == pytest.approx(1)
            and min(probabilities.values()) >= 0
        )
        assert row.predicted == max(probabilities, key=probabilities.get)
        assert (row.confidence, row.borderline) == (
            probabilities[row.predicted],
            row.confidence < 0.5,
        )


def test_streaming_scores_match_batch_scores(spark, data_dir, scores):
    assert_same_rows(scoring_stream(spark, data_dir).collect(), scores)


def test_restarted_stream_scores_unlabelled_lots_exactly_once(
    spark, data_dir, scores, tmp_path
):
    lots = read_known_lots(spark, data_dir).drop(TARGET).toArrow()
    (tmp_path / "inbox").mkdir()
    for i, batch in enumerate((lots[:100], lots[100:])):
        pq.write_table(batch, tmp_path / "inbox" / f"{i}.parquet")
        job = ScoringStream(
            spark, f"{tmp_path}/job", saved.load_boosted_scorer(spark, data_dir)
        )
        result = job.catch_up(
            read_file_stream(spark, f"{tmp_path}/inbox", job.source_table)
        )
    assert_same_rows(result.collect(), [(row.row_id, None, *row[2:]) for row in scores])


def test_scoring_micro_batch_avoids_full_sales_scan_and_shuffle(
    spark, data_dir, trained, tmp_path
):
    sale = {
        "sale_price": 300_000.0,
        "sale_date": datetime(2020, 5, 1),
        "sale_year": 2020,
    }
    sales = replicate_row(spark, "property_sales", sale, bbl="string(id)")
    job = ScoringStream(
        spark,
        str(tmp_path),
        Scorer.load(spark, saved.get_or_train_boosted_version(spark, data_dir), sales),
    )
    first_batch, second_batch = (
        [make_labelled_lot(row_id) | {"bbl": str(row_id)}] for row_id in (17, 2900)
    )
    measure_batch_cost(spark, job, first_batch, 0)
    n_read, n_shuffled = measure_batch_cost(spark, job, second_batch, 1)
    assert n_read < N_STORED / 5 and n_shuffled < N_STORED / 20
    assert sorted(row.row_id for row in job.read().collect()) == [17, 2900]


def test_forecast_uses_features_shifted_by_one_year(spark, data_dir, trained, tmp_path):
    version_dir = saved.get_or_train_boosted_version(spark, data_dir)
    mtimes_before = get_file_mtimes(version_dir)
    forecast = collect_by_key(queries.next_year_forecast(spark, data_dir), "row_id")
    assert get_file_mtimes(version_dir) == mtimes_before
    assert (
        macro_f1(*zip(*((row[TARGET], row.predicted) for row in forecast.values())))
        >= 0.7
    )

    shift_exprs = {
        name: f"{name[:-4]}{int(name[-4:]) + 1}"
        for name in (*HISTORY_COLUMNS, *FLAG_COLUMNS)
    }
    shift_exprs |= {f"{series}_fy2025": series for series in VALUE_SERIES} | {
        "yrbuilt": "yrbuilt - 1"
    }
    shift_exprs |= {f"{label}_2025": f"int({TARGET} = '{label}')" for label in CLASSES}
    lots = read_known_lots(spark, data_dir).withColumns(
        {name: F.expr(expr) for name, expr in shift_exprs.items()}
    )
    sales = read_table(spark, data_dir, "property_sales").withColumn(
        "sale_year", F.expr("sale_year - 1")
    )
    expected = write_features(lots, sales, str(tmp_path))
    feature_indices = [
        i
        for i, name in enumerate(expected.names)
        if name not in ("building_era", "last_sale_year")
    ]
    for row in expected.rows.collect():
        actual = forecast[row.row_id].features
        assert [actual[i] for i in feature_indices] == pytest.approx(
            [row.features[i] for i in feature_indices], abs=1e-4
        )


def test_ablation_compares_refits_with_saved_model(spark, data_dir, trained):
    rows = collect_by_key(feature_ablation(spark, data_dir), "feature_set")
    holdout = [
        (row[TARGET], row.predicted) for row in trained.values() if row.split == "test"
    ]
    unused = (
        queries.boosted_importance_screen(spark, data_dir)
        .where("importance = 0")
        .collect()
    )
    assert (
        rows["all"].f1_macro == pytest.approx(macro_f1(*zip(*holdout)))
        and rows["all"].dropped == []
    )
    assert rows["no_unused"].dropped == sorted(row.feature for row in unused)
    assert (
        rows["no_sales"].dropped == sorted(SALE_FEATURES)
        and "cumul_growth_fy2025" in rows["no_collinear"].dropped
    )
    for row in rows.values():
        assert (row.n_features + len(row.dropped), row.n_train + row.n_test) == (
            138,
            len(trained),
        )
        assert (
            row.f1_macro >= 0.7 and row.f1_loss == rows["all"].f1_macro - row.f1_macro
        )


def test_truncated_ensemble_matches_model_trained_for_fewer_rounds(spark):
    label_expr = "element_at(array('undervalued', 'fairly_valued', 'overvalued'), int(id % 50 div 17) + 1)"
    df = spark.range(200).selectExpr(
        "id AS row_id", "array(double(id)) AS features", f"{label_expr} AS {TARGET}"
    )
    features = FeatureTable(df, ["x"])
    dataset = TreeDataset(features, 200)
    small_model, large_model = (
        dataset.fit({"n_estimators": rounds, "num_leaves": 4, "max_bins": 64})
        for rounds in (2, 4)
    )
    expected = small_model.score(features, "row_id").collect()
    assert (
        large_model.first_rounds(spark, 2).score(features, "row_id").collect()
        == expected
    )
    assert large_model.score(features, "row_id").collect() != expected


def test_unlabelled_lots_are_scored_without_sales(spark, data_dir, trained, caplog):
    lots = read_table(spark, data_dir, "labeled_lots").drop(TARGET)
    assert (
        len(
            Scorer.load(
                spark, saved.get_or_train_boosted_version(spark, data_dir), None
            )
            .score(lots)
            .collect()
        )
        == lots.count()
    )
    assert "lacks 12 features" in caplog.text


def test_feature_importances_sum_to_split_count(spark, data_dir, trained):
    version_dir = saved.get_or_train_boosted_version(spark, data_dir)
    rows = sorted(
        queries.boosted_importance_screen(spark, data_dir).collect(),
        key=lambda row: row.importance_rank,
    )
    ensembles = BoostedModel.load(spark, version_dir).ensembles.values()
    n_splits = sum(
        tree.numNodes // 2 for ensemble in ensembles for tree in ensemble.trees
    )

    assert len(rows) == 138 and sum(row.importance for row in rows) == n_splits
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert (rows[0].share, rows[-1].cumulative_share) == (
        rows[0].importance / n_splits,
        1,
    )
    assert (rows[0].verdict, rows[-1].verdict) == ("low", "zero")
    assert {row.feature for row in rows if row.is_sale_feature} == set(SALE_FEATURES)
    assert [
        line["feature"] for line in read_csv_folder(f"{version_dir}/importance.csv")
    ] == [row.feature for row in rows]


def test_balanced_class_weights_predict_minority_class_where_concentrated(
    spark, caplog
):
    counts = {
        (1.0, "overvalued"): 10,
        (1.0, "fairly_valued"): 20,
        (0.0, "fairly_valued"): 170,
    }
    rows = [
        (x, [x, 5.0], label)
        for (x, label), count in counts.items()
        for _ in range(count)
    ]
    df = create_small_dataframe(
        spark, rows, {"x": "double", "features": "array<double>", TARGET: "string"}
    )
    features = FeatureTable(
        df.selectExpr("*", "monotonically_increasing_id() AS row_id"), ["x", "constant"]
    )
    model = TreeDataset(features, len(rows)).fit({"n_estimators": 2, "num_leaves": 3})
    predicted = {row.x: row.predicted for row in model.score(features, "x").collect()}
    assert (
        predicted == {0.0: "fairly_valued", 1.0: "overvalued"}
        and model.split_counts()["constant"] == 0
    )
    assert "2 leaves instead of 3" in caplog.text


def test_seeded_training_is_independent_of_row_order(spark):
    x_expr = "pmod(hash(id), 1000003) / 1000003"
    label_expr = f"CASE WHEN {x_expr} < 0.3 THEN 'undervalued' WHEN {x_expr} < 0.8 THEN 'fairly_valued' ELSE 'overvalued' END"
    df = spark.range(12_000).selectExpr(
        "id AS row_id", f"array({x_expr}) AS features", f"{label_expr} AS {TARGET}"
    )

    def fit_split_thresholds(train_df):
        model = TreeDataset(FeatureTable(train_df, ["x"]), 12_000).fit(
            {"n_estimators": 1, "num_leaves": 2}
        )
        return [
            re.findall(r"<= (\S+)\)", ensemble.toDebugString)
            for ensemble in model.ensembles.values()
        ]

    assert (
        fit_split_thresholds(df) == fit_split_thresholds(df.repartition(5)) != [[], []]
    )


def test_latest_ignores_incomplete_version(spark, tmp_path):
    registry = ModelShelf(spark, str(tmp_path), "boosted")
    assert registry.latest() is None
    with registry.new_version() as complete_dir:
        Path(complete_dir).mkdir(parents=True)
    with pytest.raises(OSError), registry.new_version() as incomplete_dir:
        Path(incomplete_dir).mkdir()
        raise OSError
    assert registry.latest() == complete_dir


def test_model_dir_changes_when_input_tables_change(spark, tmp_path):
    original_dir = get_model_dir(
        spark, write_tables(spark, tmp_path, labeled_lots=[make_labelled_lot(1)])
    )
    assert get_model_dir(spark, str(tmp_path)) == original_dir
    assert (
        get_model_dir(
            spark,
            write_tables(spark, tmp_path, labeled_lots=[make_labelled_lot(2)] * 2),
        )
        != original_dir
    )
