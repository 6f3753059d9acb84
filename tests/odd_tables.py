"""A small data folder drawn from awkward values. Every row, and all corrupted text, is made up for the tests."""

import random
from datetime import datetime

from lotlens.ingest.rolls import MEASURE_FIELDS, TEXT_FIELDS
from lotlens.ingest.sales import EXPECTED_HEADERS
from lotlens.schema import CLASSES, FLAG_COLUMNS, HISTORY_COLUMNS
from tests import rows

_NUMERALS = [
    "12",
    " 12 ",
    "+0040",
    "1.5e3",
    "12.",
    ".5",
    "-0.25",
    "1,000",
    "1d",
    "0x1F",
    "NaN",
    "1e999",
    "",
    " ",
    "NA",
]
_KEY_NUMERALS = [
    "1",
    "2",
    "2",
    "3.9",
    "-4.5",
    "1234567",
    "1e3",
    " 7\r",
    "abc",
    "",
    "1e19",
    "9223372036854775808",
    "٣",
]
_TEXTS = ["K4", "k4", "K4 ", " NA", "NA", "null", "", 'CAFÉ "X', "a\\b", "00017"]
_DATES = [
    "2020-02-29",
    " 2020-03-01 07:08:09\n",
    "12/31/2019",
    "02/30/2020",
    "2020-1-2",
    "1/2/2020",
    "43831",
    None,
]
_AMOUNTS = [
    None,
    0.0,
    -1.0,
    -1200.0,
    0.5,
    1.0,
    100.0,
    104.0,
    107.0,
    52_000.0,
    85_000.0,
    100_000.0,
    115_000.0,
    3e9,
]
_BBLS = ["1000010001"] * 6 + [
    " 1000010001\t",
    "1000010002 ",
    "41234567001",
    *(f"20000100{n:02d}" for n in range(12)),
]


def generate_edge_case_tables(seed=1):
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "roll_lines": _generate_roll_lines(rng),
        "sale_sheets": _generate_sale_sheets(rng),
        "assessments": [
            rows.record(
                record_id,
                rng.choice([2019, 2020, 2021, 2023, 2024, 2025, 2026, 2026, "26"]),
                **_generate_lot(rng),
            )
            for record_id in rng.sample(range(5000), 500)
        ],
        "lot_panel": [
            rows.make_panel_lot(row_id, **_generate_lot(rng), **_generate_history(rng))
            for row_id in range(900)
        ],
        "labeled_lots": [
            _generate_labelled_lot(rng, row_id) for row_id in range(-5, 300)
        ],
        "property_sales": [_generate_sale(rng) for _ in range(70)] * 2,
        "holdout_scores": _generate_holdout_scores(rng),
        "search_checkpoints": [
            _generate_search_checkpoint(rng, save_id)
            for save_id in rng.sample(range(1000), 150)
        ],
        "lot_lookups": _generate_lookup_requests(),
        "boroughs": [
            {"boro": boro, "boro_name": name}
            for boro, name in ((1, "East"), (2, "West"), (3, "East"))
        ],
    }


def _generate_roll_lines(rng):
    def make_edge_case_line(n_fields):
        fields = {name: rng.choice(_NUMERALS) for name in MEASURE_FIELDS}
        fields |= {name: rng.choice(_TEXTS) for name in TEXT_FIELDS}
        fields |= {rng.choice(["boro", "block", "lot"]): rng.choice(_KEY_NUMERALS)}
        return rows.make_roll_line(
            n_fields,
            rectype=rng.choice(["1", "1", "1", " 1 ", "2", "", "01"]),
            **fields,
        )

    def make_valid_line(lot):
        return rows.make_roll_line(
            lot=lot % 25,
            bldg_class="A1",
            gross_sqft=100,
            finacttot=rng.randrange(700, 1300, 50),
        )

    duplicates = [make_edge_case_line(140) for _ in range(6)]
    lines = []
    file_specs = [
        (2019, "tc1", 140),
        (2024, "tc1", 124),
        (2024, "tc234", 1),
        (2025, "tc1", 150),
        (2025, "tc234", 139),
    ]
    for file_no, (year, file_kind, width) in enumerate(
        [*file_specs, (2026, "tc234", 140), (2026, "tc1", 140), (2026, "tc1", 90)]
    ):
        ragged_lines = [
            make_edge_case_line(
                rng.choice([1, 6, 60, width, width, width + 20, width + 21, 160, 161])
            )
            for _ in range(40)
        ]
        file_lines = [
            make_edge_case_line(width),
            *ragged_lines,
            *duplicates,
            *map(make_valid_line, range(30)),
        ]
        lines += rows.make_roll_file_rows(
            year, file_kind, file_lines, name=f"roll_{file_no}.txt"
        )
    return lines


def _generate_sale_sheets(rng):
    def make_cell(column):
        if column in ("BOROUGH", "BLOCK", "LOT"):
            return rng.choice(["1"] * 20 + _KEY_NUMERALS)
        choices_by_column = {
            "SALE PRICE": ["10000", "10001", " 5e5 ", "250000", "-", "$450,000"],
            "SALE DATE": _DATES,
        }
        return rng.choice(choices_by_column.get(column, [None, *_NUMERALS, *_TEXTS]))

    def make_sheet(file_name, title_rows, has_header=True):
        columns = rng.sample(
            [*EXPECTED_HEADERS[:12], *EXPECTED_HEADERS[13:], "EASEMENT", "LOT"], 19
        )
        header = [
            rng.choice(
                [column, column.title(), f" {column}\n", column.replace(" ", " \r\n")]
            )
            for column in columns
        ]
        body = [
            [make_cell(column) for column in columns][: rng.choice([19, 19, 19, 9, 0])]
            for _ in range(25)
        ]
        return rows.make_sheet_rows(
            file_name,
            [
                *title_rows,
                *([header + [None]] if has_header else []),
                *body,
                None,
                *body[:5],
            ],
        )

    return [
        *make_sheet("2019_east.xlsx", []),
        *make_sheet("2020_east.xls", [["Sales"], [None], None, []]),
        *make_sheet("2021_late_header.xlsx", [["Sales"]] * 9),
        *make_sheet("2022_too_late_header.xlsx", [["Sales"]] * 10),
        *make_sheet("2023_false_header.xlsx", [["By borough", "and block"]]),
        *make_sheet("2024_no_header.xlsx", [], has_header=False),
        *make_sheet("2024_upper.XLSX", []),
        *make_sheet("copy_2024.xlsx", []),
        *rows.make_sheet_rows("2025_unreadable.xlsx", [None]),
        {"source_file": "2026_no_top.xlsx", "row_no": 12, "cells": ["1"]},
    ]


def _generate_lot(rng):
    return {
        "bbl": rng.choice(_BBLS),
        "boro": rng.choice([1] * 10 + [2, 3, 10, -1]),
        "bldg_class": rng.choice(
            ["K4"] * 12 + ["k4", "K4 ", None, "", "Unknown", "É1", "𝒜", "￮"]
        ),
        "fintaxclass": rng.choice(["1"] * 6 + ["2", None]),
        "zip_code": rng.choice(["00017", "17", " 00017", None, "Unknown", ""]),
        "zoning": rng.choice([None, "R1", "r1"]),
        "gross_sqft": rng.choice([1000.0] * 8 + [1200.0, 0.5, 0.0, -5.0, None]),
        "residential_area_gross": rng.choice(
            [None, 0.0, 0.0, 0.0, 900.0, -3.0, rng.uniform(1, 2000)]
        ),
        "yrbuilt": rng.choice(
            [1950.0] * 8 + [None, 0.0, -5.0, 1900.0, 1901.0, 2030.0, 2031.0]
        ),
        "finacttot": rng.choice(
            [*_AMOUNTS, 10_000.0, 25_000.0, 100_000.0, 100_000.0, 100_000.0]
        ),
        **{
            name: rng.choice(_AMOUNTS)
            for name in ("finactland", "finmkttot", "land_area", "units", "lot_frt")
        },
        "lot_dep": rng.choice([None, 100.0]),
    }


def _generate_history(rng):
    market_value = rng.choice([None, 5e5, 5e5, 5e5, float(rng.randrange(-1000, 10**6))])
    history = {name: rng.choice(_AMOUNTS) for name in HISTORY_COLUMNS}
    return history | {"finmkttot_fy2025": market_value, "finacttot_fy2021": None}


def _generate_labelled_lot(rng, row_id):
    flags = {name: int(rng.random() < 0.3) for name in FLAG_COLUMNS}
    overrides = {
        "gross_sqft": rng.choice([1000.0, 1200.0, 0.5]),
        "target_2026": rng.choice([*CLASSES, "unknown"]),
    }
    return rows.make_labelled_lot(
        row_id, **(_generate_lot(rng) | _generate_history(rng) | flags | overrides)
    )


def _generate_sale(rng):
    date = rng.choice(
        [
            None,
            datetime(2019, 12, 31, 23, 59, 59),
            datetime(2020, 1, 1),
            datetime(2024, 2, 29),
        ]
    )
    price = rng.choice([49_999, 50_000, 300_000, rng.randrange(10**5, 10**8)])
    return rows.sale(
        rng.choice(_BBLS), price, rng.choice([2019, 2019, 2024, 2025, 2026]), date
    )


def _generate_holdout_scores(rng):
    scores = [
        {
            "case_id": case_id,
            "model_name": model_name,
            "fold": rng.choice([0, 0, 1, 2, -1]),
            "actual": rng.choice([*CLASSES, *CLASSES, "unknown", None, "Overvalued"]),
            **{
                f"p_{label}": rng.choice([0.0, 0.2, 0.4, 0.4, 0.5, 0.5, 0.7, 0.9, None])
                for label in CLASSES
            },
        }
        for model_name, n_cases in (("one", 150), ("One", 60), ("one ", 8), ("rare", 4))
        for case_id in range(n_cases)
    ]
    return scores + scores[::3]


def _generate_search_checkpoint(rng, save_id):
    grid = [{"a": 1, "b": 0.5}, {"a": 1, "B": 0.5}, {"a": 2e-6}, {"a": 0}]
    equivalent_grid = [
        {"b": 0.50, "a": 1.0},
        {"B": 0.5, "a": 1},
        {"a": 0.000002},
        {"a": 0.0},
    ]
    trials = [
        (rng.choice(equivalent_grid), rng.choice([-1, -1, -2, 0.5, 0.75]))
        for _ in range(rng.randrange(7))
    ]
    body = rows.make_search_state_json(rng.sample(grid, rng.randrange(4)), trials)
    truncated = body[: rng.randrange(len(body))]
    choices = [body] * 8 + [
        None,
        truncated,
        body[:-1],
        body + "}",
        body + body,
        body.replace('"', "'"),
        "",
        "{}",
        "[]",
    ]
    return rows.make_search_checkpoint(
        save_id, f"search {rng.randrange(30)}", rng.choice(choices)
    )


def _generate_lookup_requests():
    bbl_texts = [
        *dict.fromkeys(_BBLS),
        "\n1000010002",
        "1-00001-0001",
        "100001",
        "",
        " ",
        None,
        "１000010001",
    ]
    requested_at = datetime(2026, 1, 1)
    requests = [
        {"request_id": i, "asked_at": requested_at, "bbl_text": text}
        for i, text in enumerate(bbl_texts)
    ]
    return requests + requests[::2]
