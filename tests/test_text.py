"""The rules for reading dirty text. The malformed values are made up for the tests."""

from datetime import datetime

from lotlens.functions import numeric, text
from lotlens.functions.expressions import quoted
from lotlens.storage.reports import create_small_dataframe


def check(spark, expression, expected, input_type="string"):
    """Assert that ``expression``, evaluated on column ``x``, maps each key of ``expected`` to its value."""
    df = create_small_dataframe(
        spark, [[value] for value in expected], {"x": input_type}
    )
    assert dict(df.selectExpr("x", expression).collect()) == expected


def test_parses_numbers(spark):
    valid = {
        "12": 12.0,
        " 12 ": 12.0,
        "\t+0040\r\n": 40.0,
        "12.": 12.0,
        "-.5": -0.5,
        "1.5E3": 1500.0,
        "1e308": 1e308,
    }
    invalid = [
        "",
        " ",
        ".",
        "1,000",
        "1d",
        "1f",
        "$900",
        "0x1F",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
    ]
    invalid += ["٣", "1\xa0", "1\x85"]
    check(
        spark,
        text.as_number("x"),
        valid | dict.fromkeys([*invalid, "9" * 100_000, None]),
    )


def test_integer_parsing_truncates_toward_zero_and_returns_null_on_overflow(spark):
    in_range = {"3.9": 3, "-3.9": -3, "1e3": 1000, "-9223372036854775808": -(2**63)}
    check(
        spark,
        text.as_whole_number("x"),
        in_range | dict.fromkeys(["9223372036854775808", "-1e19", "abc"]),
    )


def test_only_exact_missing_markers_become_null(spark):
    unchanged = {value: value for value in (" NA", "na", " ", "NONE", "0")}
    check(spark, text.as_text("x"), unchanged | dict.fromkeys(text.MISSING_MARKERS))


def test_parses_dates(spark):
    valid = {
        "2020-02-29": datetime(2020, 2, 29),
        " 2020-03-01 07:08:09\n": datetime(2020, 3, 1, 7, 8, 9),
        "12/31/2019": datetime(2019, 12, 31),
    }
    out_of_range = ["02/30/2020", "2021-02-29", "2020-01-01 24:00:00", "0000-01-01"]
    invalid = [*out_of_range, "2020-1-2", "2020", "2020-01-01T00:00:00"]
    check(spark, text.as_timestamp("x"), valid | dict.fromkeys(invalid))


def test_parses_excel_serial_dates(spark):
    serial_dates = {
        43831.0: datetime(2020, 1, 1),
        43831.333333333336: datetime(2020, 1, 1, 8),
        0.0: datetime(1899, 12, 30),
    }
    check(
        spark,
        text.serial_date_as_timestamp("x"),
        serial_dates | dict.fromkeys([1e300, -1e6, 2958466.0, None]),
        "double",
    )


def test_lot_key_pads_without_truncating(spark):
    check(
        spark,
        text.lot_key("4", "x", "7"),
        {12: "4000120007", 1234567: "412345670007", -12: "4-00120007"},
        "bigint",
    )


def test_normalizes_column_name_case_and_whitespace(spark):
    check(
        spark,
        text.normalize_column_name("x"),
        {" Sale\r\n  price\n": "SALE PRICE", "café": "CAFÉ", None: ""},
    )


def test_quoted_escapes_quotes_and_backslashes(spark):
    raw_value = "it's \\n"
    check(spark, f"x = {quoted(raw_value)}", {raw_value: True, "it's \n": False})


def test_clipping_preserves_null(spark):
    check(
        spark,
        numeric.clip_nullable("x", 0, 5),
        {-1.0: 0.0, 3.0: 3.0, 9.0: 5.0, None: None},
        "double",
    )


def test_percentages_round_half_up(spark):
    check(
        spark,
        numeric.rounded_pct("x", "2000"),
        {1: 0.1, 23: 1.2, 29: 1.5, 0: 0.0, 2000: 100.0},
        "bigint",
    )
