"""Tests for feature values against manually computed results, and for feature table invariants."""

import math
from datetime import datetime

import pytest

from lotlens.features import formulas, queries
from lotlens.features.encoders import Encoders
from lotlens.features.jobs import read_features, write_features
from lotlens.features.sales import SaleRules, summarize_sales
from lotlens.features.table import FeatureRules
from lotlens.functions.expressions import aliased
from lotlens.schema import HISTORY_YEARS, VALUE_SERIES
from lotlens.sources.tables import read_table
from tests.rows import make_labelled_lot, sale
from tests.support import assert_same_rows, collect_by_key, make_table


def compute_features(spark, feature_exprs, *lots):
    lots_df = make_table(
        spark,
        "labeled_lots",
        [
            make_labelled_lot(row_id, **overrides)
            for row_id, overrides in enumerate(lots)
        ],
    )
    return sorted(lots_df.selectExpr("row_id", *aliased(feature_exprs)).collect())


def make_assessment_history(*values):
    return {f"finacttot_fy{year}": value for year, value in zip(HISTORY_YEARS, values)}


def test_projection_extrapolates_linear_trend(spark):
    histories = (
        make_assessment_history(100, 200, 300, 400, 500, 600),
        make_assessment_history(*[123_457] * 6),
        make_assessment_history(900, 0, 0, 0, 0, 0),
    )
    rising, flat, falling = (
        row[1:4] for row in compute_features(spark, formulas.projections(), *histories)
    )
    assert (rising, flat, falling) == (
        (700, 700 / 600, 100),
        (123_457, 1, 0),
        (0, 1, 0),
    )


def test_assess_at_cap_includes_exactly_four_and_seven_percent_growth(spark):
    lots = (
        make_assessment_history(0, 0, 0, 0, 10_000, latest_value)
        for latest_value in (10_399, 10_400, 10_700, 10_701)
    )
    assert [
        row.assess_at_cap
        for row in compute_features(spark, formulas.yearly_changes(), *lots)
    ] == [0, 1, 1, 0]


def test_building_era_upper_bound_is_inclusive(spark):
    lots = ({"yrbuilt": year} for year in (None, 0, 1900, 1901, 2030, 2031))
    rows = compute_features(spark, formulas.structure(), *lots)
    assert [row.building_era for row in rows] == [0, 0, 1, 2, 7, 0]
    assert [row.building_age for row in rows] == [None, 200, 126, 125, 0, 0]


def test_sale_summary_picks_latest_by_date_and_accepts_custom_rules(spark):
    rows = [
        sale(" 1 ", 300_000, 2024, datetime(2024, 6, 1)),
        sale("1", 500_000, 2024, None),
        sale("1", 100_000, 2020, datetime(2020, 1, 1)),
        sale("1", 49_999, 2025),
        sale("1", 900_000, 2026),
    ]
    sales_df = make_table(spark, "property_sales", rows)
    assert_same_rows(
        summarize_sales(sales_df).collect(),
        [("1", 3, 300_000.0, 2024, 500_000.0, 300_000.0, 75_000.0)],
    )
    custom_summary_df = summarize_sales(
        sales_df, SaleRules(min_price=600_000, cutoff_year=2026)
    )
    assert_same_rows(
        custom_summary_df.collect(),
        [("1", 1, 900_000.0, 2026, 900_000.0, 900_000.0, 0.0)],
    )


def test_features_are_finite_and_independent_of_current_values_and_row_order(
    spark, odd_dir, tmp_path
):
    labelled_df, sales_df = (
        read_table(spark, odd_dir, name) for name in ("labeled_lots", "property_sales")
    )
    modified_df = labelled_df.drop(*VALUE_SERIES).repartition(5)
    write_features(modified_df, sales_df.repartition(3), str(tmp_path))

    saved_features = read_features(spark, str(tmp_path))
    rows = saved_features.rows.collect()
    assert len(saved_features.names) == 138 and saved_features.names == sorted(
        saved_features.names
    )
    assert all(math.isfinite(value) for row in rows for value in row.features)
    assert_same_rows(rows, queries.feature_table(spark, odd_dir).collect())
    assert len(list((tmp_path / "encoders" / "codes").glob("source=*"))) == 4


def test_features_with_missing_inputs_are_omitted(spark, odd_dir, tmp_path, caplog):
    labelled_df = read_table(spark, odd_dir, "labeled_lots")
    missing_year_df = labelled_df.drop(
        *(name for name in labelled_df.columns if "2022" in name)
    )
    features = write_features(missing_year_df, None, str(tmp_path))
    assert "sale features are left out" in caplog.text
    assert not set(formulas.SALE_FEATURES) & set(features.names)
    assert [name[-4:] for name in features.names if name.startswith("assess_yoy")] == [
        "2021",
        "2023",
        "2024",
        "2025",
    ]

    units_by_row_id = {
        row.row_id: row.features[features.names.index("units")]
        for row in features.rows.collect()
    }
    aligned_df = features.aligned(["n_sales", "units"], "row_id")
    assert {row.row_id: row.features for row in aligned_df.collect()} == {
        row_id: [0.0, units] for row_id, units in units_by_row_id.items()
    }
    assert "lacks 1 features" in caplog.text


def test_missing_column_drops_only_dependent_features(spark, tmp_path, caplog):
    land_values = {
        f"finactland_fy{year}": 10.0 * step
        for step, year in enumerate((2020, 2021, 2023, 2024, 2025), 1)
    }
    lot = make_labelled_lot(
        1,
        target_2026="unknown",
        finmkttot_fy2021=50.0,
        finmkttot_fy2025=150.0,
        **land_values,
    )
    lots_df = make_table(spark, "labeled_lots", [lot]).drop(
        "zip_code", "zoning", "finactland_fy2022", "finmkttot_fy2020"
    )
    features = write_features(
        lots_df,
        make_table(spark, "property_sales", []),
        str(tmp_path),
        keep_unknown=True,
    )
    values = dict(zip(features.names, features.rows.first().features))
    assert len(values) == 125 and {
        "assess_yoy_fy2022",
        "overvalued_2022",
        "log_finacttot_fy2020",
    } < set(values)
    assert (
        values["land_yoy_fy2023"],
        values["proj_finactland_fy2026"],
        values["mkt_trend"],
    ) == (0.5, 60, 2)
    assert "no column zoning, which costs the features ['zoning_code']" in caplog.text
    assert (
        "['land_ratio_fy2022', 'land_yoy_fy2022', 'log_finactland_fy2022']"
        in caplog.text
    )


def test_custom_history_years_are_applied_to_minimal_input_and_saved(spark, tmp_path):
    lots_df = make_table(
        spark,
        "labeled_lots",
        [
            make_labelled_lot(
                1, **make_assessment_history(9.0, 9.0, 100.0, 200.0, 9.0, 9.0)
            )
        ],
    )
    minimal_df = lots_df.select(
        "row_id", "bbl", "target_2026", "yrbuilt", *make_assessment_history(*range(6))
    )
    rules = FeatureRules(SaleRules(cutoff_year=2023), history_years=(2022, 2023))
    features = write_features(minimal_df, None, str(tmp_path), rules=rules)
    values = dict(zip(features.names, features.rows.first().features))
    assert (
        values["assess_trend"],
        values["proj_finacttot_fy2024"],
        values["building_age"],
    ) == (1, 300, 74)
    assert FeatureRules.load(spark, f"{tmp_path}/encoders") == rules


@pytest.mark.parametrize(
    ("zip_code", "code"), [("B", 1), (None, 2), ("Unknown", 2), ("b", None)]
)
def test_saved_category_codes_apply_to_new_lots(spark, tmp_path, zip_code, code):
    train_rows = [
        make_labelled_lot(row_id, zip_code=value)
        for row_id, value in enumerate(["B", "A", "B", None])
    ]
    Encoders(spark, str(tmp_path)).fit_codes(
        make_table(spark, "labeled_lots", train_rows), at_most=4
    )
    new_lots_df = make_table(
        spark, "labeled_lots", [make_labelled_lot(9, zip_code=zip_code)]
    )
    assert (
        collect_by_key(
            Encoders(spark, str(tmp_path)).with_codes(new_lots_df), "row_id"
        )[9].zip_code_code
        == code
    )
