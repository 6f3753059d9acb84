"""Parse sales spreadsheets, whose headers vary between files, into a single table of market sales."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, columns, quoted, stack
from lotlens.functions.text import (
    as_number,
    as_type,
    normalize_column_name,
    serial_date_as_timestamp,
    lot_key,
    trimmed,
)
from lotlens.operators.joins import join_lookup
from lotlens.operators.spreading import ensure_parallelism
from lotlens.operators.steps import with_expensive_columns
from lotlens.schema import SALE_COLUMNS

# Source columns to keep. The output column names are these headers in snake_case.
EXPECTED_HEADERS = (
    "BOROUGH",
    "NEIGHBORHOOD",
    "BUILDING CLASS CATEGORY",
    "BLOCK",
    "LOT",
    "ADDRESS",
    "APARTMENT NUMBER",
    "ZIP CODE",
    "RESIDENTIAL UNITS",
    "COMMERCIAL UNITS",
    "TOTAL UNITS",
    "LAND SQUARE FEET",
    "GROSS SQUARE FEET",
    "YEAR BUILT",
    "TAX CLASS AT TIME OF SALE",
    "BUILDING CLASS AT TIME OF SALE",
    "SALE PRICE",
    "SALE DATE",
)
# The header is the first scanned row that contains both keywords, falling back to its usual position.
HEADER_KEYWORDS = ("BOROUGH", "BLOCK")
HEADER_SCAN_ROWS = 10
DEFAULT_HEADER_ROW = 4

# Transfers at or below this price are gifts or administrative transfers, not arm's-length sales.
NOMINAL_SALE_PRICE = 10_000

# Sales files are Excel workbooks whose name starts with the sale year.
IS_SALES_FILE = "source_file RLIKE " + quoted(r"(?s)\A20[0-9]{2}.*\.xlsx?\z")

_KEY_PARTS = ("borough", "block", "lot")
_EXPECTED_HEADERS_EXPR = f"array({', '.join(map(quoted, EXPECTED_HEADERS))})"
_MISSING_HEADERS_EXPR = (
    f"array_sort(array_except({_EXPECTED_HEADERS_EXPR}, column_names))"
)


def _get_file_key_columns(sheets: DataFrame) -> list[str]:
    """Return the columns that identify a file. Directory reads also include the path, since file names can repeat."""
    return [name for name in ("source_file", "file_path") if name in sheets.columns]


def find_headers(sheets: DataFrame) -> DataFrame:
    """Detect the header of each file that has rows in the header scan range.

    Returns one row per file with ``readable``, ``error``, ``header_found``, ``header_row`` and ``column_names``.
    """
    has_keywords = " AND ".join(
        f"contains(upper(concat_ws(' ', cells)), {quoted(word)})"
        for word in HEADER_KEYWORDS
    )
    candidates = sheets.where(f"row_no < {HEADER_SCAN_ROWS}").selectExpr(
        "*", f"{has_keywords} AS has_words"
    )
    header_cells = f"min_by(cells, struct(NOT has_words, row_no)) FILTER (WHERE has_words OR row_no = {DEFAULT_HEADER_ROW})"
    return candidates.groupBy(*_get_file_key_columns(sheets)).agg(
        *columns(
            readable="count(cells) > 0",
            error="max(error)" if "error" in sheets.columns else "string(NULL)",
            header_found="bool_or(has_words)",
            header_row=f"coalesce(min(row_no) FILTER (WHERE has_words), {DEFAULT_HEADER_ROW})",
            column_names=f"transform(coalesce({header_cells}, array()), cell -> {normalize_column_name('cell')})",
        )
    )


def find_unreadable_files(headers: DataFrame) -> DataFrame:
    """Return the files in ``headers`` that could not be read, with the error if available."""
    return headers.where("NOT readable").select(
        *_get_file_key_columns(headers), "error"
    )


def describe_headers(sheets: DataFrame) -> DataFrame:
    """Report each file's header position, present and missing column names, and data row count."""
    # Rows past the scan range always follow the header, so pre-aggregate them into one bucket before the join.
    row_counts = sheets.groupBy(
        *_get_file_key_columns(sheets),
        *columns(place=f"least(row_no, {HEADER_SCAN_ROWS})"),
    ).count()
    header_exprs = {
        "header_row": f"coalesce(header_row, {DEFAULT_HEADER_ROW})",
        "header_found": "coalesce(header_found, false)",
        "column_names": "coalesce(column_names, array())",
    }
    return (
        join_lookup(row_counts, find_headers(sheets), _get_file_key_columns(sheets))
        .selectExpr(
            *_get_file_key_columns(sheets), "place", "count", *aliased(header_exprs)
        )
        .groupBy(*_get_file_key_columns(sheets), *header_exprs)
        .agg(
            *columns(
                missing_names=_MISSING_HEADERS_EXPR,
                n_data_rows="sum(IF(place > header_row, count, 0))",
            )
        )
    )


def clean_sales(
    sheets: DataFrame, headers: DataFrame, nominal_price: float = NOMINAL_SALE_PRICE
) -> DataFrame:
    """Parse the data rows of each sales file and return the deduplicated market sales."""
    positions = f"transform({_EXPECTED_HEADERS_EXPR}, name -> int(array_position(column_names, name)) - 1) AS positions"
    layouts = headers.selectExpr(
        *_get_file_key_columns(sheets), "header_row", positions
    )
    sales_sheets = ensure_parallelism(sheets.where(IS_SALES_FILE))
    data_rows = join_lookup(
        sales_sheets, layouts, _get_file_key_columns(sheets), "inner"
    ).where("row_no > header_row")

    index_exprs = {
        name.lower().replace(" ", "_"): f"positions[{index}]"
        for index, name in enumerate(EXPECTED_HEADERS)
    }
    value_exprs = {
        name: as_type(f"get(cells, {index})", SALE_COLUMNS[name])
        for name, index in index_exprs.items()
    }
    value_exprs["apartment_number"] = (
        f"coalesce({trimmed(value_exprs['apartment_number'])}, '')"
    )
    if "is_number" in sheets.columns:
        serial_date = serial_date_as_timestamp(
            as_number(f"get(cells, {index_exprs['sale_date']})")
        )
        value_exprs["sale_date"] = (
            f"IF(get(is_number, {index_exprs['sale_date']}), {serial_date}, {value_exprs['sale_date']})"
        )

    return (
        with_expensive_columns(data_rows, value_exprs)
        .select("source_file", *value_exprs)
        .where(f"sale_price > {nominal_price}")
        .dropna(subset=_KEY_PARTS)
        .distinct()
        .selectExpr(
            "*",
            f"{lot_key(*_KEY_PARTS)} AS bbl",
            "int(left(source_file, 4)) AS sale_year",
        )
        .select(*SALE_COLUMNS)
    )


def profile_sales_quality(sales: DataFrame) -> DataFrame:
    """Count rows per sale year, rows per BBL length and nulls per column in a single scan."""
    null_counts = {
        f"nulls_{name}": f"count_if({name} IS NULL)" for name in SALE_COLUMNS
    }
    counts = sales.groupBy("sale_year", *columns(bbl_length="length(bbl)")).agg(
        *columns(n="count(*)", **null_counts)
    )
    metrics = [
        *(
            (quoted(measure), f"string({measure})", "n")
            for measure in ("sale_year", "bbl_length")
        ),
        *(("'nulls'", quoted(name), f"nulls_{name}") for name in SALE_COLUMNS),
    ]
    return (
        counts.selectExpr(stack(["measure", "item", "n"], metrics))
        .where("n > 0")
        .groupBy("measure", "item")
        .agg(*columns(n_rows="sum(n)"))
    )
