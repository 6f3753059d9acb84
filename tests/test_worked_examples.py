"""Query tests on a small synthetic dataset, with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from math import log, sqrt

import pytest

from lotlens.catalog import get_all_queries
from lotlens.ingest.sales import EXPECTED_HEADERS
from lotlens.schema import FAIR, HISTORY_YEARS, OVER, SALE_COLUMNS, UNDER, UNKNOWN
from tests.rows import (
    make_labelled_lot,
    make_panel_lot,
    record,
    make_roll_file_rows,
    make_roll_line,
    sale,
    make_search_state_json,
    make_search_checkpoint,
    make_sheet_rows,
)
from tests.support import assert_same_rows, write_tables


def make_value_series(prefix, *values):
    return {f"{prefix}_fy{year}": value for year, value in zip(HISTORY_YEARS, values)}


def make_holdout_case(case_id, fold, actual, predicted):
    probabilities = {
        f"p_{label}": 0.8 if label == predicted else 0.1
        for label in (UNDER, FAIR, OVER)
    }
    return {
        "case_id": case_id,
        "model_name": "m",
        "fold": fold,
        "actual": actual,
        **probabilities,
    }


DEFAULT_SALE = {
    name: {"string": "", "double": 1.0}.get(dtype)
    for name, dtype in SALE_COLUMNS.items()
}
HOME = {"gross_sqft": 10.0, "zip_code": " 7 "}
TABLES = {
    "boroughs": [{"boro": 1, "boro_name": "East"}],
    "roll_lines": make_roll_file_rows(
        2026,
        "tc1",
        [
            make_roll_line(units=text)
            for text in (" 12 ", "+0040", "1.5e3", "1,000", "NA")
        ],
    ),
    "sale_sheets": [
        *make_sheet_rows(
            "a", [["Sales"], [" borough", "Block", None, "sale\n price"], ["1"], []]
        ),
        *make_sheet_rows("b", [["no header"]] * 3),
    ],
    "assessments": [
        record(1, 2022, "a", finacttot=100.0),
        record(2, 2023, "a", finacttot=150.0),
        record(3, 2024, "a", finacttot=None),
        record(4, 2024, "a", finacttot=7.0),
        record(5, 2024, "a", finacttot=7.0),
        record(6, 2026, "a", finacttot=300.0),
        record(7, 2024, "b", finacttot=0.0),
        record(8, 2025, "b", finacttot=9.0),
        record(9, 2026, "c", finacttot=1.0),
    ],
    # Ten lots built in the 1950s with a median of 100 per square foot, five with a null year built, and two ineligible.
    "lot_panel": [
        *(
            make_panel_lot(i, finacttot=1000.0 * ratio)
            for i, ratio in enumerate([79, 84, 89, *[100] * 4, 111, 116, 121])
        ),
        *(make_panel_lot(i, yrbuilt=None) for i in range(10, 15)),
        make_panel_lot(15, yrbuilt=1959.0, finacttot=0.0),
        make_panel_lot(16, gross_sqft=0.0),
    ],
    "labeled_lots": [
        make_labelled_lot(
            1,
            **HOME,
            bbl="a",
            target_2026=OVER,
            finacttot=800.0,
            finmkttot=1600.0,
            yrbuilt=2016.0,
        )
        | make_value_series("finacttot", 100.0, 200.0, 300.0, 400.0, 500.0, 600.0)
        | make_value_series("finmkttot", 1000.0, None, None, None, None, 1800.0)
        | {
            "finactland_fy2020": 25.0,
            "undervalued_2023": 1,
            "undervalued_2024": 1,
            "overvalued_2025": 1,
        },
        make_labelled_lot(
            2,
            **HOME,
            bbl=" b",
            finacttot=400.0,
            finmkttot=400.0,
            finacttot_fy2025=200.0,
            yrbuilt=None,
        )
        | {"fairly_valued_2025": 1},
        make_labelled_lot(
            3,
            bbl="c",
            gross_sqft=10.0,
            finacttot=200.0,
            finmkttot=600.0,
            finactland_fy2021=-5.0,
        ),
        make_labelled_lot(
            4,
            **HOME,
            bbl="b ",
            target_2026=UNKNOWN,
            boro=9,
            bldg_class="Z9",
            finacttot=-1.0,
        ),
    ],
    "property_sales": [
        DEFAULT_SALE | sale("a", 60_000, 2020, datetime(2020, 1, 1)),
        DEFAULT_SALE | sale(" a", 100_000, 2024),
        DEFAULT_SALE | sale("b", 49_999, 2024),
        DEFAULT_SALE | sale("c", 70_000, 2026, datetime(2026, 1, 1)),
    ],
    "holdout_scores": [
        *[make_holdout_case(1, 1, OVER, OVER)] * 2,
        make_holdout_case(2, 2, OVER, OVER),
        make_holdout_case(3, 2, FAIR, OVER),
        make_holdout_case(4, 0, FAIR, UNDER),
        make_holdout_case(5, 3, UNKNOWN, FAIR),
    ],
    "lot_lookups": [
        {"request_id": request_id, "asked_at": datetime(2026, 1, 1), "bbl_text": text}
        for request_id, text in [
            (1, " a\t"),
            (1, " a\t"),
            (2, "b"),
            (3, "A"),
            (4, None),
        ]
    ],
    "search_checkpoints": [
        make_search_checkpoint(
            1,
            "open",
            make_search_state_json(
                [{"a": 1}, {"a": 2, "b": 3}, {"a": 4}],
                [({"a": 1.0}, 1), ({"a": 4}, -1)],
            ),
        ),
        make_search_checkpoint(2, "open", '{"candidates": ['),
        make_search_checkpoint(3, "cleared", make_search_state_json([{"a": 1}])),
        make_search_checkpoint(4, "cleared", None),
    ],
}

FOUND_NAMES = ["BOROUGH", "BLOCK", "", "SALE PRICE"]
EXPECTED = {
    "roll_number_audit WHERE field_name IN ('units', 'yrbuilt')": [
        ("FY2026", "units", 3, 1, 1, 12.0, 1500.0),
        ("FY2026", "yrbuilt", 0, 5, 0, None, None),
    ],
    "sales_header_report": [
        (
            "a",
            1,
            True,
            FOUND_NAMES,
            sorted(set(EXPECTED_HEADERS) - set(FOUND_NAMES)),
            2,
        ),
        ("b", 4, False, [], sorted(EXPECTED_HEADERS), 0),
    ],
    "sales_quality_report": [
        *(("sale_year", "2020", 1), ("sale_year", "2024", 2), ("sale_year", "2026", 1)),
        *(("bbl_length", "1", 3), ("bbl_length", "2", 1), ("nulls", "sale_date", 2)),
    ],
    "panel_year_coverage": [
        *(
            ("FY2020", 0, 0, 0, 0, 2),
            ("FY2021", 0, 0, 0, 0, 2),
            ("FY2022", 1, 1, 1, 0, 1),
        ),
        *(
            ("FY2023", 1, 1, 1, 0, 1),
            ("FY2024", 4, 2, 1, 1, 1),
            ("FY2025", 1, 1, 0, 1, 2),
        ),
    ],
    "repeated_lot_report": [("FY2024", "a", 3, 2, 3, None, 7.0)],
    "yearly_changes WHERE bbl <> 'c'": [
        *(
            ("a", 2022, 100.0, None, None),
            ("a", 2023, 150.0, 0.5, None),
            ("a", 2024, None, -1.0, -1.5),
        ),
        *(
            ("a", 2026, 300.0, None, None),
            ("b", 2024, 0.0, None, None),
            ("b", 2025, 9.0, 5.0, None),
        ),
    ],
    "peer_bin_distribution": [
        *(("decade", "1950", 11, 0, 1950.0, 1959.0), ("decade", "0", 5, 5, None, None)),
        *(
            ("size_bin", "xs", 16, 16, None, None),
            ("market_bin", "q1", 16, 16, None, None),
        ),
    ],
    "peer_level_audit": [
        (2026, 0, 1, 10, 2, 2, 6, 5),
        *((2026, level, 0, 0, 0, 0, 0, 5) for level in range(1, 5)),
        *(
            (year, level, 0, 0, 0, 0, 0, 0)
            for year in HISTORY_YEARS
            for level in range(5)
        ),
    ],
    "peer_setting_sweep": [
        *((10, 5, 3, 3, 9, 1), (15, 5, 2, 2, 11, 1), (20, 5, 1, 1, 13, 1)),
        *((10, 10, 3, 3, 4, 6), (15, 10, 2, 2, 6, 6), (20, 10, 1, 1, 8, 6)),
        *((threshold, 30, 0, 0, 0, 16) for threshold in (10, 15, 20)),
    ],
    "label_distribution WHERE label_year >= 2024": [
        *((2024, UNDER, 1, 0.25, 1.0), (2024, UNKNOWN, 3, 0.75, None)),
        *(
            (2025, OVER, 1, 0.25, 0.5),
            (2025, FAIR, 1, 0.25, 0.5),
            (2025, UNKNOWN, 2, 0.5, None),
        ),
        *(
            (2026, OVER, 1, 0.25, 1 / 3),
            (2026, FAIR, 2, 0.5, 2 / 3),
            (2026, UNKNOWN, 1, 0.25, None),
        ),
    ],
    "status_transitions WHERE label_year >= 2025": [
        *(
            (2025, UNDER, OVER, 1, 1.0),
            (2025, UNKNOWN, FAIR, 1, 1 / 3),
            (2025, UNKNOWN, UNKNOWN, 2, 2 / 3),
        ),
        *((2026, OVER, OVER, 1, 1.0), (2026, FAIR, FAIR, 1, 1.0)),
        *((2026, UNKNOWN, FAIR, 1, 0.5), (2026, UNKNOWN, UNKNOWN, 1, 0.5)),
    ],
    "snapshot_features": [
        (1, log(61), 3.0, log(4), 600.0),
        (2, log(21), 0.0, 0.0, None),
        (3, 0.0, None, None, 0.0),
    ],
    "yearly_level_features WHERE row_id <> 2": [
        (
            1,
            *map(log, range(101, 602, 100)),
            log(26),
            *[0.0] * 5,
            log(1001),
            *[0.0] * 4,
            log(1801),
        )
        + (10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 0.25, *[0.0] * 5),
        (3, *[0.0] * 7, None, *[0.0] * 22),
    ],
    "trend_features": [
        (1, 1.0, 2.0, 3.0, 4.0, 5.0, *[-1.0] * 4, 0.8, 5.0, 0.8, -4.2),
        (2, *[0.0] * 4, 10.0, *[0.0] * 5, 10.0, 0.0, -10.0),
        (3, *[0.0] * 13),
    ],
    "status_features": [
        (1, *[0] * 9, 0, 1, 0, 0, 1, 0, 1, 0, 0, 1, 2, 0, 1),
        (2, *[0] * 17, 1, 0, 0, 1, 2),
        (3, *[0] * 22),
    ],
    "group_value_features": [
        (1, 400.0, 400.0, 200 * sqrt(2), 1.5, 400.0, 400.0, 1.5),
        (2, 400.0, 400.0, 200 * sqrt(2), 0.5, 400.0, 400.0, 0.5),
        (3, None, None, None, None, 400.0, 400.0, 0.0),
    ],
    "sale_features": [
        (
            1,
            1,
            2,
            1e5,
            log(100_001),
            2024,
            2,
            1e5,
            80_000.0,
            10_000.0,
            10_000.0,
            50.0,
            log(51),
        ),
        *((row_id, 0, 0, 0.0, 0.0, 0, 26, *[0.0] * 6) for row_id in (2, 3)),
    ],
    # The projections are 700, 400 / 3 and 0.
    "projection_backtest": [
        ("A1", 3, 2 / 3, 0.5, (1 / 8 + 2 / 3 + 1) / 3, (1 / 4 + 1 / 2 + 1) / 3)
    ],
    "class_weights": [(OVER, 1, 1.5, False, 2 / 3), (FAIR, 2, 0.75, True, 2 / 3)],
    "cv_summary": [("m", 2, 2 / 3, 1 / 3)],
    "label_sanity": [
        (OVER, 1, 80.0, 80.0, None, 2.0, 2.0, None, None),
        (FAIR, 2, 30.0, 30.0, 10 * sqrt(2), 2.0, 2.0, sqrt(2), None),
    ],
    "sales_match_rate": [(1, 3, 1, 100 / 3, False, 100 / 3)],
    "borough_label_summary": [
        (1, "East", 3, 1, 2, 0, 0, 33.3, 66.7, 0.0, 25.0, 50.0, 0.0),
        (9, "Unknown", 1, 0, 0, 0, 1, 0.0, 0.0, 0.0, 25.0, 50.0, 0.0),
    ],
    "top_building_classes": [("A1", 1, 3, 0, 2, 1, 0), ("Z9", 2, 1, 0, 0, 0, 1)],
    "lot_vs_peers": [
        (1, "a", 80.0, 3, 40.0, 100.0, "above"),
        (2, " b", 40.0, 3, 40.0, 0.0, "within"),
        (3, "c", 20.0, 3, 40.0, -50.0, "below"),
    ],
    "peer_value_histogram": [
        (1, "A1", bin_index, 4.0 * bin_index, 4.0 * bin_index + 4, 1, 1 / 3)
        for bin_index in (5, 10, 20)
    ],
    "assessment_history WHERE row_id > 1": [
        *(
            (2, " b", 2025, 200.0),
            (2, " b", 2026, 400.0),
            (3, "c", 2026, 200.0),
            (4, "b ", 2026, -1.0),
        ),
    ],
    "status_history WHERE row_id = 1": [
        *((1, "a", year, FAIR, False) for year in (2020, 2021, 2022)),
        *(
            (1, "a", 2023, UNDER, True),
            (1, "a", 2024, UNDER, True),
            (1, "a", 2025, OVER, True),
        ),
    ],
    "lot_lookup": [
        (1, True, 1, "East", "A1", "7", 10.0, 2016.0, 800.0, OVER),
        (2, True, 4, "Unknown", "Z9", "7", 10.0, 1950.0, -1.0, UNKNOWN),
        *((request_id, False, *[None] * 8) for request_id in (3, 4)),
    ],
    "lot_profiles WHERE bbl <> 'a'": [
        (
            "b",
            4,
            "Unknown",
            "Z9",
            "7",
            10.0,
            1950.0,
            None,
            None,
            None,
            UNKNOWN,
            [2026],
            [-1.0],
            [FAIR] * 6,
        )
        + (None,) * 7,
        (
            "c",
            3,
            "East",
            "A1",
            None,
            10.0,
            1950.0,
            None,
            None,
            None,
            FAIR,
            [2026],
            [200.0],
            [FAIR] * 6,
        )
        + (3, 30.0, 40.0, 60.0, 20.0, -50.0, "below"),
    ],
    "search_resume_plan": [("open", 2, "a", 2.0, 1), ("open", 2, "b", 3.0, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each example's rows. Queries run concurrently, since one small query leaves most cores idle."""
    tables_dir = write_tables(spark, tmp_path_factory.mktemp("worked"), **TABLES)

    def collect_rows(example):
        query_name, _, condition = example.partition(" WHERE ")
        return (
            get_all_queries()[query_name](spark, tables_dir)
            .where(condition or "true")
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        return {example: pool.submit(collect_rows, example) for example in EXPECTED}


@pytest.mark.parametrize("example", EXPECTED)
def test_query_returns_expected_rows(results, example):
    assert_same_rows(results[example].result(), EXPECTED[example])


def test_yearly_rolls_are_labelled_independently(spark, tmp_path):
    ratios = [84, *[100] * 8, 116]
    records = [
        record(i, 2025, "a", finacttot=1000.0 * ratio) for i, ratio in enumerate(ratios)
    ]
    tables_dir = write_tables(
        spark, tmp_path, assessments=[*records, record(10, 2026, "a")]
    )
    labels = [
        row[3:]
        for row in sorted(
            get_all_queries()["yearly_roll_labels"](spark, tables_dir).collect()
        )
    ]
    assert labels == [(UNDER, 10), *[(FAIR, 10)] * 8, (OVER, 10), (UNKNOWN, None)]


def test_coarser_market_bins_group_dissimilar_lots(spark, tmp_path):
    """Twenty 10-lot bins alternate between two ratios, so a 40-lot bin has one ratio on each side of its median."""
    lots = [
        make_panel_lot(i, finmkttot_fy2025=float(i), finacttot=1e5 * (1 + i // 10 % 2))
        for i in range(200)
    ]
    result_df = get_all_queries()["market_bin_comparison"](
        spark, write_tables(spark, tmp_path, lot_panel=lots)
    )
    assert_same_rows(
        result_df.collect(), [(UNDER, FAIR, 100, 0.5), (OVER, FAIR, 100, 0.5)]
    )
