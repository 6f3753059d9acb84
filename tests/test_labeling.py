"""Tests for peer labels against manually computed results, and for approximation error bounds."""

import logging
import math
from collections import Counter, defaultdict

import pytest

from lotlens.labeling import queries
from lotlens.labeling.bins import estimate_bin_edges
from lotlens.labeling.jobs import label_panel
from lotlens.labeling.labels import PeerRules, bin_lots, explain_labels
from lotlens.schema import FLAG_COLUMNS, TARGET
from tests.rows import make_panel_lot
from tests.support import assert_near_rank, assert_same_rows, collect_by_key, make_table


def make_panel(spark, lots):
    return make_table(
        spark,
        "lot_panel",
        [make_panel_lot(row_id, **overrides) for row_id, overrides in enumerate(lots)],
    )


def collect_label_explanations(spark, lots):
    return explain_labels(bin_lots(make_panel(spark, lots))).orderBy("row_id").collect()


def test_fairly_valued_bounds_are_inclusive(spark):
    upper, lower = 100 * 1.15, 100 * 0.85
    values = [
        upper,
        math.nextafter(upper, 200),
        lower,
        math.nextafter(lower, 0),
        *[100.0] * 6,
        None,
        0.0,
        -5.0,
    ]
    rows = collect_label_explanations(
        spark, [{"finacttot": value, "gross_sqft": 1.0} for value in values]
    )
    assert [row.label for row in rows[:4]] == [
        "fairly_valued",
        "overvalued",
        "fairly_valued",
        "undervalued",
    ]
    assert {(row.peer_level, row.peer_count, row.peer_median) for row in rows[:10]} == {
        (0, 10, 100.0)
    }
    assert {(row.label, row.peer_level, row.value_per_sqft) for row in rows[10:]} == {
        ("unknown", None, None)
    }


def test_fallback_peer_groups_include_only_unlabelled_lots(spark):
    lots = [
        *[{"yrbuilt": 1950.0, "finacttot": 900_000.0}] * 12,
        *[{"yrbuilt": 1960.0, "finacttot": 100_000.0}] * 9,
        *[{"yrbuilt": 1970.0, "finacttot": 200_000.0}] * 9,
        *[{"fintaxclass": None}] * 10,
        *[{"bldg_class": None}] * 10,
        *[{"bldg_class": "a1"}] * 9,
        {"gross_sqft": 0.0},
    ]
    assert Counter(
        (row.peer_level, row.peer_median, row.label)
        for row in collect_label_explanations(spark, lots)
    ) == {
        (0, 900.0, "fairly_valued"): 12,
        (2, 150.0, "undervalued"): 9,
        (2, 150.0, "overvalued"): 9,
        (4, 100.0, "fairly_valued"): 10,
        (None, None, "unknown"): 19,
    }


def test_label_panel_applies_custom_rules_and_skips_missing_year(
    spark, tmp_path, caplog
):
    lots = [
        {"finacttot": value, "finacttot_fy2020": 200 - value, "bldg_class": str(value)}
        for value in (94, 100, 106)
    ]
    panel_df = make_panel(spark, lots).drop("finacttot_fy2022")
    with caplog.at_level(logging.INFO, logger="lotlens"):
        labelled_df = label_panel(
            panel_df,
            str(tmp_path),
            PeerRules(5, 3, [("boro", "bldg_class"), ("boro", "absent")]),
        )

    assert labelled_df.columns == [
        *panel_df.columns,
        *(flag for flag in FLAG_COLUMNS if "2022" not in flag),
        TARGET,
    ]
    assert_same_rows(
        labelled_df.select(
            "row_id", TARGET, "overvalued_2020", "fairly_valued_2021"
        ).collect(),
        [(0, "undervalued", 1, 0), (1, "fairly_valued", 0, 0), (2, "overvalued", 0, 0)],
    )
    assert "2022 is not labelled" in caplog.text
    assert (
        "label_year=2026, peer_level=0, n_groups=0, n_resolved=0, n_remaining=3"
        in caplog.text
    )
    assert "label_year=2026, label=overvalued, n_lots=1" in caplog.text


@pytest.fixture(scope="module")
def large_panel(spark):
    """Return a skewed panel of 40,000 lots, a third of them in one peer group."""
    return spark.range(0, 40_000, 1, 6).selectExpr(
        "id AS row_id",
        "1 AS boro",
        "IF(id % 3 = 0, 'K4', string(id % 400)) AS bldg_class",
        "1000D AS gross_sqft",
        "exp(pmod(hash(id), 100000) / 10000) AS finacttot",
    )


def test_approx_medians_preserve_peer_groups_and_are_within_rank_error(large_panel):
    lots_df = bin_lots(large_panel)
    exact, approx = (
        collect_by_key(explain_labels(lots_df, use_approx), "row_id")
        for use_approx in (False, True)
    )
    groups = defaultdict(list)
    for row_id, row in approx.items():
        assert (row.peer_level, row.peer_count) == (
            exact[row_id].peer_level,
            exact[row_id].peer_count,
        )
        assert row == exact[row_id] or row.bldg_class == "K4"
        groups[row.bldg_class, row.peer_median].append(row.value_per_sqft)
    assert len(groups) == 401
    for (_, median), values in groups.items():
        assert_near_rank(median, values, 0.5, error=0.005)


def test_approx_labels_are_exact_for_small_groups(spark, odd_dir):
    approx_df = queries.approx_peer_labels(spark, odd_dir)
    exact_df = queries.peer_label_detail(spark, odd_dir)
    assert approx_df.dtypes == exact_df.dtypes
    assert_same_rows(approx_df.collect(), exact_df.collect())


def test_approx_bin_edges_are_within_rank_error(large_panel):
    market_value_expr = "IF(row_id % 7 = 0, NULL, finacttot) AS finmkttot_fy2025"
    lots_df = large_panel.selectExpr(
        market_value_expr, "double(NULL) AS residential_area_gross"
    )
    values = [row[0] for row in lots_df.collect() if row[0] is not None]
    edges = sorted(estimate_bin_edges(lots_df).collect())
    assert [(row.edge_no, row.n_values) for row in edges] == [
        (edge_no, len(values)) for edge_no in range(21)
    ]
    assert (edges[0].edge, edges[-1].edge) == (min(values), max(values))
    for row in edges:
        assert_near_rank(row.edge, values, row.edge_no / 20, error=0.001)


def test_approx_bin_edges_are_non_decreasing(spark, odd_dir):
    edges = sorted(queries.approx_bin_edges(spark, odd_dir).collect())
    assert len(edges) == 27 and edges == sorted(
        edges, key=lambda row: (row.source_column, row.edge)
    )
