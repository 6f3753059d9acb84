"""Tests for evaluation reports against manually computed results."""

import pytest

from lotlens.evaluation.confidence import find_borderline, profile_confidence
from lotlens.evaluation.jobs import write_model_comparison
from lotlens.evaluation.quality import compute_class_metrics, build_confusion_matrix
from lotlens.schema import FAIR, OVER, UNDER
from lotlens.sources.tables import TABLE_SCHEMAS
from lotlens.storage.reports import create_small_dataframe
from tests.support import assert_same_rows, collect_by_key, read_csv_folder

# Columns: case ID, model name, fold, actual class, P(undervalued), P(fairly valued), P(overvalued).
CASES = [
    (1, "timid", 0, UNDER, 0.5, 0.25, 0.25),
    (1, "timid", 0, UNDER, 0.5, 0.25, 0.25),
    (2, "timid", 0, FAIR, 0.0, 1.0, 0.0),
    (3, "timid", 0, OVER, 0.25, 0.375, 0.375),
    (4, "timid", 0, OVER, None, 0.0, 1.0),
    (5, "timid", 0, None, 0.375, 0.25, 0.375),
    (1, "sure", 0, UNDER, 1.0, 0.0, 0.0),
    (2, "twin", 0, OVER, 0.0, 0.0, 1.0),
]


@pytest.fixture(scope="module")
def scores(spark):
    return create_small_dataframe(spark, CASES, TABLE_SCHEMAS["holdout_scores"])


def test_metrics_are_zero_for_class_with_no_predictions(scores):
    model_scores_df = scores.where("model_name = 'timid'")
    confusion_df = build_confusion_matrix(model_scores_df).drop("model_name")
    assert_same_rows(
        confusion_df.collect(),
        [(UNDER, 1, 1, 0, 0), (FAIR, 2, 0, 1, 0), (OVER, 3, 0, 1, 0)],
    )
    assert_same_rows(
        compute_class_metrics(model_scores_df)
        .select("label", "class_precision", "class_recall", "f1")
        .collect(),
        [(UNDER, 1.0, 1.0, 1.0), (FAIR, 0.5, 1.0, 2 / 3), (OVER, 0.0, 0.0, 0.0)],
    )


def test_model_comparison_is_sorted_by_rank_and_ties_share_a_rank(scores, tmp_path):
    comparison = collect_by_key(
        write_model_comparison(scores, str(tmp_path)), "model_name"
    )
    assert (comparison["timid"].f1_macro, comparison["timid"].gap) == pytest.approx(
        (5 / 9, 4 / 9)
    )
    csv_rows = [
        (row["model_name"], row["model_rank"], row["consider_dropping"])
        for row in read_csv_folder(tmp_path)
    ]
    assert csv_rows == [
        ("sure", "1", "false"),
        ("twin", "1", "false"),
        ("timid", "3", "true"),
    ]


def test_borderline_threshold_is_exclusive_and_ties_break_by_class_name(scores):
    expected = [
        ("timid", 3, OVER, FAIR, OVER, 0.375, 0.0),
        ("timid", 5, None, OVER, UNDER, 0.375, 0.0),
    ]
    assert_same_rows(find_borderline(scores).collect(), expected)
    overall = collect_by_key(profile_confidence(scores), "model_name", "predicted")[
        "timid", "all"
    ]
    assert (overall.n_cases, overall.pct_below_50, overall.pct_below_60) == (4, 50, 75)
