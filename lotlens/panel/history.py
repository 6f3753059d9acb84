"""Lot history across the yearly assessment rolls."""

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, columns, is_in, quoted
from lotlens.functions.numeric import clip_nullable, growth
from lotlens.operators.dedupe import get_latest_per_key
from lotlens.operators.joins import join_lookup
from lotlens.schema import (
    ASSESSED,
    BASE_YEAR,
    HISTORY_YEARS,
    LABEL_YEARS,
    VALUE_SERIES,
    fiscal_year,
    history_column_name,
)

# Year-over-year changes beyond these bounds are new buildings or data errors, and would dominate typical changes.
MAX_YEARLY_GROWTH = 5
MAX_GROWTH_CHANGE = 5


def _fiscal_year_predicate(year: int) -> str:
    return f"fiscal_year = {quoted(fiscal_year(year))}"


IS_BASE_RECORD = _fiscal_year_predicate(BASE_YEAR)
IS_PANEL_RECORD = is_in("fiscal_year", map(fiscal_year, LABEL_YEARS))


def build_wide_panel(records: DataFrame) -> DataFrame:
    """Join each base-year record with the values from its lot's first record in each history year.

    A single aggregation deduplicates and pivots all years, so only one join is needed rather than one per year.
    """
    pivot_exprs = {
        history_column_name(
            series, year
        ): f"min_by({series}, record_id) FILTER (WHERE {_fiscal_year_predicate(year)})"
        for year in HISTORY_YEARS
        for series in VALUE_SERIES
    }
    history_df = records.where(is_in("fiscal_year", map(fiscal_year, HISTORY_YEARS)))
    return join_lookup(
        records.where(IS_BASE_RECORD),
        history_df.groupBy("bbl").agg(*columns(**pivot_exprs)),
        ["bbl"],
    )


def deciding_records(records: DataFrame) -> DataFrame:
    """Deduplicate for :func:`build_wide_panel`, keeping all base-year records and each lot's first per other year."""
    return get_latest_per_key(
        records,
        ["bbl", "fiscal_year", f"IF({IS_BASE_RECORD}, record_id, NULL)"],
        "~record_id",
    )


def compute_year_coverage(records: DataFrame) -> DataFrame:
    """Count the records and lots in each history year, and their overlap with the base-year lots."""
    lot_counts_df = (
        records.where(IS_PANEL_RECORD)
        .groupBy("bbl")
        .agg(
            *columns(
                **{
                    f"n_{year}": f"count_if({_fiscal_year_predicate(year)})"
                    for year in LABEL_YEARS
                }
            )
        )
    )
    in_base_year = f"n_{BASE_YEAR} > 0"
    coverage_exprs = [
        {
            "fiscal_year": quoted(fiscal_year(year)),
            "n_records": f"coalesce(sum(n_{year}), 0)",
            "n_lots": f"count_if(n_{year} > 0)",
            "n_matched": f"count_if(n_{year} > 0 AND {in_base_year})",
            "n_history_only": f"count_if(n_{year} > 0 AND NOT {in_base_year})",
            "n_base_only": f"count_if(n_{year} = 0 AND {in_base_year})",
        }
        for year in HISTORY_YEARS
    ]
    year_structs = ", ".join(
        f"struct({', '.join(aliased(fields))})" for fields in coverage_exprs
    )
    return lot_counts_df.agg(*columns(years=f"array({year_structs})")).selectExpr(
        "inline(years)"
    )


def find_duplicate_lots(records: DataFrame) -> DataFrame:
    """Find lots duplicated within a year, with their record count, distinct version count and first record."""
    versions_df = records.groupBy("fiscal_year", "bbl", *VALUE_SERIES).agg(
        *columns(n_copies="count(*)", record_id="min(record_id)")
    )
    lots_df = versions_df.groupBy("fiscal_year", "bbl").agg(
        *columns(
            n_records="sum(n_copies)",
            n_versions="count(*)",
            first_record_id="min(record_id)",
            first_finacttot=f"min_by({ASSESSED}, record_id)",
            max_finacttot=f"max({ASSESSED})",
        )
    )
    return lots_df.where("n_records > 1")


def compute_assessment_changes(records: DataFrame) -> DataFrame:
    """Compute assessed value, year-over-year growth and acceleration per lot and year. Changes across gaps are null."""
    yearly_df = (
        records.where("fiscal_year RLIKE " + quoted(r"\AFY[0-9]{4}\z"))
        .groupBy("bbl", *columns(roll_year="int(substring(fiscal_year, 3))"))
        .agg(*columns(**{ASSESSED: f"min_by({ASSESSED}, record_id)"}))
    )
    window = "OVER (PARTITION BY bbl ORDER BY roll_year)"
    yoy_growth = growth(ASSESSED, "previous", MAX_YEARLY_GROWTH)
    # Growth is null in the first year after a gap, so acceleration is null for that year and the next.
    acceleration = clip_nullable("speedup", -MAX_GROWTH_CHANGE, MAX_GROWTH_CHANGE)
    return (
        yearly_df.selectExpr(
            "*",
            f"lag({ASSESSED}) {window} AS previous",
            f"lag(roll_year) {window} AS last_seen",
        )
        .selectExpr(
            "*", f"IF(last_seen = roll_year - 1, {yoy_growth}, NULL) AS assess_yoy"
        )
        .selectExpr("*", f"assess_yoy - lag(assess_yoy) {window} AS speedup")
        .selectExpr(
            "bbl",
            "roll_year",
            ASSESSED,
            "assess_yoy",
            f"{acceleration} AS assess_accel",
        )
    )
