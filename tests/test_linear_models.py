"""Tests for PCA and linear classifiers against NumPy references, and for the linear training job."""

import logging

import numpy as np
import pytest

from lotlens.evaluation.quality import compare_models
from lotlens.features.table import FeatureTable
from lotlens.models import queries, saved
from lotlens.models.huber import Examples
from lotlens.models.metrics import Confusion
from lotlens.models.newton import Penalty
from lotlens.models.scaling import measure
from lotlens.models.sql import FEATURE_SCALING
from lotlens.schema import CLASSES, TARGET
from lotlens.sources.tables import read_table
from lotlens.storage.reports import create_small_dataframe
from tests.support import macro_f1, read_csv_folder, run_sql, make_table


@pytest.fixture(scope="module")
def standardized(data_dir):
    """Return the sample lots' standardized features and labels from DuckDB, ordered by row ID."""
    query = f"SELECT features, {TARGET} FROM ({FEATURE_SCALING}) JOIN labeled_lots USING (row_id) ORDER BY row_id"
    features, labels = zip(*run_sql(data_dir, query)[1])
    return np.array(features), np.array(labels)


@pytest.fixture(scope="module")
def toy(spark):
    """Build 300 rows in four partitions with features: a signal, a noisy copy, large-mean noise and a constant."""
    rng = np.random.default_rng(0)
    signal = rng.normal(size=300)
    matrix = np.column_stack(
        [
            signal,
            signal + rng.normal(0, 0.1, 300),
            rng.normal(1e9, 1, 300),
            np.full(300, 0.1),
        ]
    )
    labels = np.array(CLASSES)[np.digitize(signal + rng.normal(0, 0.3, 300), [-1, 0.5])]
    rows = zip(matrix.tolist(), labels.tolist(), [i % 3 + 1 for i in range(300)])
    df = create_small_dataframe(
        spark, rows, {"features": "array<double>", TARGET: "string", "fold": "int"}
    ).repartition(4)
    return FeatureTable(df, list("abcd")), matrix, labels


def huber_loss_and_gradient(inputs, labels, label, weights, intercept):
    """Return the mean weighted one-vs-rest modified Huber loss and its weight and intercept gradients."""
    signs = np.where(labels == label, 1, -1)
    sample_weights = np.where(
        labels == label, len(labels) / (len(set(labels)) * (labels == label).sum()), 1
    )
    margins = signs * (inputs @ weights + intercept)
    losses = np.where(margins >= -1, np.maximum(0, 1 - margins) ** 2, -4 * margins)
    score_grads = (
        sample_weights
        * signs
        * np.where(margins >= -1, -2 * np.maximum(0, 1 - margins), -4)
    )
    return (
        (sample_weights * losses).mean(),
        score_grads @ inputs / len(labels),
        score_grads.mean(),
    )


def test_moments_match_numpy(toy):
    features, matrix, _ = toy
    moments = measure(features)
    assert moments.n_rows == 300 and moments.scaler.deviations[3] == 0
    np.testing.assert_allclose(moments.scaler.means, matrix.mean(axis=0))
    np.testing.assert_allclose(
        moments.scaler.deviations[:3], matrix.std(axis=0)[:3], rtol=1e-6
    )
    np.testing.assert_allclose(
        moments.correlations, np.pad(np.corrcoef(matrix[:, :3].T), (0, 1)), atol=1e-6
    )


def test_pca_matches_numpy_svd(spark, data_dir, standardized):
    inputs, _ = standardized
    left_vectors, singular_values, _ = np.linalg.svd(inputs, full_matrices=False)
    variance_ratios = (singular_values**2 / (singular_values**2).sum())[:60]
    report = np.array(sorted(queries.pca_explained_variance(spark, data_dir).collect()))
    np.testing.assert_allclose(
        report,
        np.column_stack([range(60), variance_ratios, variance_ratios.cumsum()]),
        atol=1e-9,
    )

    rows = sorted(queries.pca_projection(spark, data_dir).collect())
    scores = np.array([row.scores for row in rows])
    np.testing.assert_allclose(
        np.abs(scores), np.abs(left_vectors * singular_values)[:, :60], atol=1e-6
    )
    np.testing.assert_allclose(
        [row.kept_norm for row in rows], np.linalg.norm(scores, axis=1)
    )
    np.testing.assert_allclose(
        [row.full_norm for row in rows], np.linalg.norm(inputs, axis=1)
    )


def test_huber_fit_converges_to_minimum(spark, data_dir, standardized):
    inputs, labels = standardized
    rows = sorted(queries.modified_huber_fit(spark, data_dir).collect())
    for label in CLASSES:
        class_rows = [row for row in rows if row.label == label]
        params = lookahead = np.array(
            [*(row.coefficient for row in class_rows), class_rows[0].intercept]
        )
        objectives = []
        for step in range(1500):
            loss, weight_grad, intercept_grad = huber_loss_and_gradient(
                inputs, labels, label, lookahead[:-1], lookahead[-1]
            )
            objectives.append(loss + 0.005 * lookahead[:-1] @ lookahead[:-1])
            next_params = lookahead - 0.01 * np.append(
                weight_grad + 0.01 * lookahead[:-1], intercept_grad
            )
            params, lookahead = next_params, next_params + (
                next_params - params
            ) * step / (step + 3)
        assert (
            class_rows[0].objective == pytest.approx(objectives[0])
            and class_rows[0].n_iterations < 30
        )
        assert class_rows[0].objective <= min(objectives) * 1.001


@pytest.mark.parametrize("l1_ratio", [0.0, 0.5, 1.0])
def test_fit_satisfies_elastic_net_optimality_conditions(toy, l1_ratio):
    features, matrix, labels = toy
    scaler = measure(features).scaler
    with Examples(features, scaler.inputs, at_most=10**6) as examples:
        fit = examples.fit(Penalty(0.1, l1_ratio))
    for label, (*weights, intercept) in zip(fit.labels, fit.weights):
        _, weight_grad, intercept_grad = huber_loss_and_gradient(
            (matrix - scaler.means) * scaler.factors, labels, label, weights, intercept
        )
        penalized_grad = (
            weight_grad
            + 0.1 * (1 - l1_ratio) * np.array(weights)
            + 0.1 * l1_ratio * np.sign(weights)
        )
        assert abs(intercept_grad) < 0.02 and np.all(
            np.abs(penalized_grad) <= 0.1 * l1_ratio * (np.array(weights) == 0) + 0.02
        )


def test_cross_validation_matches_separate_fit(toy):
    features, penalty = toy[0], Penalty(0.01)
    input_transform = measure(features).scaler.inputs
    with (
        Examples(features, input_transform, 300, n_folds=3) as cv_examples,
        Examples(features.where("fold <> 2"), input_transform, 300) as train_examples,
        Examples(
            features.where("fold = 2"), input_transform, 300
        ) as validation_examples,
    ):
        expected = validation_examples.evaluate(train_examples.fit(penalty))
        assert (
            cv_examples.cross_validate(penalty)[1].counts.tolist()
            == expected.counts.tolist()
        )
        assert expected.n_cases == 100


def test_fit_skips_missing_class_and_logs_iteration_limit(toy, caplog):
    features = toy[0].where(f"{TARGET} <> 'undervalued'")
    with Examples(features, measure(features).scaler.inputs, 300) as examples:
        fit = examples.fit(Penalty(0.01), max_iterations=2)
    assert (
        fit.labels == ["fairly_valued", "overvalued"]
        and "limit of 2 iterations" in caplog.text
    )


def test_coefficients_lie_in_pca_subspace_and_meet_f1_threshold(
    spark, data_dir, standardized
):
    inputs, labels = standardized
    rows = sorted(queries.linear_coefficients(spark, data_dir).collect())
    weights = np.array([row.coefficient for row in rows]).reshape(3, 138)
    scores = inputs @ weights.T + [row.intercept for row in rows[::138]]
    assert macro_f1(labels, np.array(sorted(CLASSES))[scores.argmax(axis=1)]) >= 0.65
    np.testing.assert_allclose(
        weights @ np.linalg.svd(inputs, full_matrices=False)[2][60:].T, 0, atol=1e-8
    )

    ranked_rows = sorted(
        rows[:138], key=lambda row: (-abs(row.coefficient), row.feature)
    )
    assert [(row.abs_rank, row.in_top_20) for row in ranked_rows] == [
        (rank, rank <= 20) for rank in range(1, 139)
    ]


def test_saved_models_score_all_lots_and_reproduce_test_metrics(spark, data_dir):
    rows = queries.linear_scoring(spark, data_dir).collect()
    model_dir = saved.get_or_train_linear_version(spark, data_dir)
    assert len(rows) == 3 * read_table(spark, data_dir, "labeled_lots").count()
    assert all(
        (row.split == "unlabelled") == (row[TARGET] == "unknown") for row in rows
    )
    assert all(
        row.predicted == max(sorted(CLASSES), key=lambda label: row[f"score_{label}"])
        for row in rows
    )
    for model in read_csv_folder(f"{model_dir}/comparison.csv"):
        family = model["model_family"]
        test_pairs = [
            (row[TARGET], row.predicted)
            for row in rows
            if (row.model_family, row.split) == (family, "test")
        ]
        assert macro_f1(*zip(*test_pairs)) == pytest.approx(float(model["f1_macro"]))
        report = read_csv_folder(f"{model_dir}/{family}/class_report.csv")
        saved_confusion = [
            [int(line[f"as_{label}"]) for label in CLASSES] for line in report
        ]
        assert saved_confusion == [
            [test_pairs.count((actual, label)) for label in CLASSES]
            for actual in CLASSES
        ]


def test_out_of_fold_predictions_fit_pca_on_training_folds(
    spark, data_dir, standardized
):
    inputs, labels = standardized
    rows = sorted(queries.out_of_fold_predictions(spark, data_dir).collect())
    best_rows = [row for row in rows if row.is_best]
    folds, norms, predicted = (
        np.array([row[name] for row in best_rows])
        for name in ("fold", "kept_norm", "predicted")
    )
    assert len(rows) == 2 * len(best_rows) == 2 * len(inputs)
    scores = [
        macro_f1(np.array(labels)[folds == fold], predicted[folds == fold])
        for fold in range(1, 6)
    ]
    assert (
        best_rows[0].score
        == max(row.score for row in rows)
        == pytest.approx(np.mean(scores))
        and np.mean(scores) > 0.65
    )

    means = inputs[folds != 2].mean(axis=0)
    components = np.linalg.svd(inputs[folds != 2] - means, full_matrices=False)[2][:60]
    expected = np.linalg.norm((inputs[folds == 2] - means) @ components.T, axis=1)
    np.testing.assert_allclose(norms[folds == 2], expected, rtol=1e-6)


def test_training_metrics_match_evaluation_metrics(spark):
    pairs = [("undervalued", "undervalued")] * 3 + [
        ("undervalued", "overvalued"),
        ("overvalued", "undervalued"),
    ] * 2
    confusion = Confusion.of(
        create_small_dataframe(spark, pairs, {TARGET: "string", "predicted": "string"})
    )
    scores = [
        {"case_id": case_id, "model_name": "m", "fold": 0, "actual": actual}
        | {f"p_{label}": float(label == predicted) for label in CLASSES}
        for case_id, (actual, predicted) in enumerate(pairs)
    ]
    evaluation = compare_models(make_table(spark, "holdout_scores", scores)).first()
    assert (
        confusion.accuracy,
        confusion.f1_macro,
        confusion.f1_weighted,
    ) == pytest.approx((3 / 7, 0.3, 3 / 7))
    assert (
        evaluation.accuracy,
        evaluation.f1_macro,
        evaluation.f1_weighted,
    ) == pytest.approx((3 / 7, 0.3, 3 / 7))
