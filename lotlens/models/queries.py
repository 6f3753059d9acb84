"""Modelling queries over the lots in a data directory that are labelled with one of the three classes."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lotlens.evaluation.quality import compute_class_metrics, build_confusion_matrix
from lotlens.features.table import FeatureTable, fit_feature_builder
from lotlens.functions.expressions import double
from lotlens.models import saved
from lotlens.models.boosted_job import read_holdout_scores, train_boosted_model
from lotlens.models.forecast import forecast_labels
from lotlens.models.huber import Examples
from lotlens.models.importance import importance_shares, screen_importance
from lotlens.models.linear import ELASTIC_NET, LinearModel, build_coefficient_table
from lotlens.models.linear_scoring import score_with_linear_models
from lotlens.models.newton import Penalty
from lotlens.models.out_of_fold import predict_out_of_fold
from lotlens.models.scaling import measure
from lotlens.models.shelf import ModelShelf, get_model_dir
from lotlens.models.training import Training
from lotlens.operators.joins import join_lookup
from lotlens.operators.spreading import ensure_parallelism
from lotlens.reporting import log_report
from lotlens.schema import TARGET
from lotlens.sources.tables import read_known_lots, read_table
from lotlens.storage.reports import create_small_dataframe, write_csv
from lotlens.storage.workspace import scratch_path, scratch_scope
from lotlens.tuning.grid import MAX_CANDIDATES

logger = logging.getLogger(__name__)

INTERPRETATION_PENALTY = Penalty(alpha=0.01)


def _features(spark: SparkSession, data_dir: str) -> FeatureTable:
    lots_df = read_known_lots(spark, data_dir)
    sales_df = read_table(spark, data_dir, "property_sales")
    builder = fit_feature_builder(lots_df, sales_df, scratch_path(spark, "encoders"))
    return builder.build(ensure_parallelism(lots_df), keep=("row_id", TARGET))


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's features, standardised to zero mean and unit variance."""
    features = _features(spark, data_dir).materialized()
    scaler = measure(features).scaler
    scaler.save(spark, scratch_path(spark, "scaler"))
    return scaler.scale(features, "row_id")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the top 60 principal components."""
    report_df = (
        measure(_features(spark, data_dir))
        .principal_components()
        .explained_variance(spark)
    )
    write_csv(report_df, scratch_path(spark, "explained-variance"))
    return report_df


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's scores on the top 60 principal components."""
    features = _features(spark, data_dir).materialized()
    projection = measure(features).principal_components()
    projection.save(spark, scratch_path(spark, "projection"))
    return projection.project(features, "row_id")


def modified_huber_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L2 linear classifier to convergence on the standardised features and return its coefficients."""
    with scratch_scope(spark):
        features = _features(spark, data_dir).materialized()
        moments = measure(features)
        with Examples(features, moments.scaler.inputs, moments.n_rows) as examples:
            fit = examples.fit(INTERPRETATION_PENALTY)
    return build_coefficient_table(spark, fit, features.names, fit.weights)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the principal components and return its ranked coefficients in feature space."""
    with scratch_scope(spark):
        features = _features(spark, data_dir).materialized()
        moments = measure(features)
        projection = moments.principal_components()
        with Examples(features, projection.inputs, moments.n_rows) as examples:
            model = LinearModel(projection, examples.fit(INTERPRETATION_PENALTY))
    write_csv(model.coefficient_matrix(spark), scratch_path(spark, "coefficients"))
    return model.ranked_coefficients(spark)


def boosted_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and train the boosted model, and return its training and test predictions with its hyperparameters."""
    model, scores_df = train_boosted_model(
        Training.of_folder(spark, data_dir), get_model_dir(spark, data_dir)
    )
    return scores_df.selectExpr(
        "row_id",
        TARGET,
        "split",
        "predicted",
        f"{int(model.params['n_estimators'])} AS n_estimators",
        f"{double(model.params['learning_rate'])} AS learning_rate",
        f"{int(model.params['num_leaves'])} AS num_leaves",
    )


def boosted_importance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the saved boosted model."""
    importance_df = screen_importance(
        spark, saved.get_or_train_boosted_version(spark, data_dir)
    )
    log_report(logger, "importance", importance_shares(importance_df))
    return importance_df


def boosted_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics and confusion counts for the saved boosted model on its test set."""
    scores_df = read_holdout_scores(
        spark, saved.get_or_train_boosted_version(spark, data_dir)
    )
    confusion_df = build_confusion_matrix(scores_df).drop("model_name", "class_no")
    return join_lookup(
        compute_class_metrics(scores_df).drop("model_name"),
        confusion_df,
        {"actual": "label"},
    )


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's class probabilities from the saved boosted model."""
    return saved.load_boosted_scorer(spark, data_dir).score(
        read_table(spark, data_dir, "labeled_lots")
    )


def linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify every lot with each saved linear model, including lots with no peer-derived label."""
    lots_df, sales_df = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "property_sales")
    )
    version_dir = saved.get_or_train_linear_version(spark, data_dir)
    return score_with_linear_models(
        lots_df, sales_df, version_dir, scratch_path(spark, "linear-scores")
    )


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's features rolled forward one year, with the label predicted by the saved boosted model."""
    lots_df, sales_df = (
        read_table(spark, data_dir, name) for name in ("labeled_lots", "property_sales")
    )
    return forecast_labels(
        lots_df, sales_df, saved.get_or_train_boosted_version(spark, data_dir)
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each lot's class for each L2 penalty, with PCA and the classifier fitted on the other folds."""
    training = Training.of_folder(spark, data_dir)
    return predict_out_of_fold(
        training, get_model_dir(spark, data_dir), scratch_path(spark, "out-of-fold")
    )
