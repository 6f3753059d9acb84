"""Years, labels and schemas shared by all jobs."""

from collections.abc import Iterable, Mapping

BASE_YEAR = 2026
HISTORY_YEARS = tuple(range(2020, BASE_YEAR))
LABEL_YEARS = (*HISTORY_YEARS, BASE_YEAR)

# Dollar values tracked as yearly time series: assessed total, assessed land and market value.
ASSESSED, LAND, MARKET = VALUE_SERIES = ("finacttot", "finactland", "finmkttot")

TARGET = f"target_{BASE_YEAR}"
UNDER, FAIR, OVER = CLASSES = ("undervalued", "fairly_valued", "overvalued")
UNKNOWN = "unknown"
# Column order of each year's status flags, which is also their precedence when several are set.
FLAG_LABELS = (OVER, UNDER, FAIR)

# Schema of a typed assessment roll record.
RECORD_COLUMNS = {
    "bbl": "string",
    "boro": "bigint",
    "block": "bigint",
    "lot": "bigint",
    "bldg_class": "string",
    "finacttot": "double",
    "finactland": "double",
    "finmkttot": "double",
    "pyacttot": "double",
    "pyactland": "double",
    "gross_sqft": "double",
    "land_area": "double",
    "num_bldgs": "double",
    "yrbuilt": "double",
    "bld_story": "double",
    "units": "double",
    "coop_apts": "double",
    "lot_frt": "double",
    "lot_dep": "double",
    "lot_irreg": "string",
    "street_name": "string",
    "zip_code": "string",
    "zoning": "string",
    "fiscal_year": "string",
    "tax_year": "string",
    "fintaxclass": "string",
    "residential_area_gross": "double",
}

# Schema of a cleaned sale record.
SALE_COLUMNS = {
    "bbl": "string",
    "borough": "bigint",
    "neighborhood": "string",
    "building_class_category": "string",
    "block": "bigint",
    "lot": "bigint",
    "address": "string",
    "apartment_number": "string",
    "zip_code": "string",
    "residential_units": "double",
    "commercial_units": "double",
    "total_units": "double",
    "land_square_feet": "double",
    "gross_square_feet": "double",
    "year_built": "double",
    "tax_class_at_time_of_sale": "string",
    "building_class_at_time_of_sale": "string",
    "sale_price": "double",
    "sale_date": "timestamp_ntz",
    "source_file": "string",
    "sale_year": "int",
}


def fiscal_year(year: int) -> str:
    """Format a year as a fiscal year name, such as ``FY2026``."""
    return f"FY{year}"


def history_column_name(series: str, year: int) -> str:
    """Return the panel column name for a value series in a history year."""
    return f"{series}_fy{year}"


def assessed_column_name(year: int) -> str:
    """Return the panel column name for the assessed total in a history year or the base year."""
    return ASSESSED if year == BASE_YEAR else history_column_name(ASSESSED, year)


def flag_column_name(label: str, year: int) -> str:
    """Return the name of the 0/1 indicator column for ``label`` in a history year."""
    return f"{label}_{year}"


def probability_column(label: str) -> str:
    """Return the name of the predicted probability column for a class."""
    return f"p_{label}"


def get_available_years(columns: Iterable[str], series: str) -> list[int]:
    """Return the history years for which ``columns`` includes a ``series`` column."""
    available_cols = set(columns)
    return [
        year
        for year in HISTORY_YEARS
        if history_column_name(series, year) in available_cols
    ]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


HISTORY_COLUMNS = {
    history_column_name(series, year): "double"
    for year in HISTORY_YEARS
    for series in VALUE_SERIES
}
FLAG_COLUMNS = {
    flag_column_name(label, year): "int"
    for year in HISTORY_YEARS
    for label in FLAG_LABELS
}
