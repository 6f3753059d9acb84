"""The lookback window used to compute features."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotlens.functions.expressions import aliased, quoted
from lotlens.schema import (
    BASE_YEAR,
    FLAG_LABELS,
    HISTORY_YEARS,
    TARGET,
    VALUE_SERIES,
    flag_column_name,
    history_column_name,
)

# Feature inputs other than the history and sales columns.
_LOT_INPUT_COLUMNS = (
    *(
        "boro",
        "bldg_class",
        "zip_code",
        "zoning",
        "gross_sqft",
        "land_area",
        "lot_frt",
        "lot_dep",
    ),
    *("num_bldgs", "units", "coop_apts", "bld_story", "yrbuilt"),
)


@dataclass(frozen=True)
class History:
    """A lookback window of ascending ``years`` and a table's missing input columns. Features target the next year."""

    years: tuple[int, ...] = HISTORY_YEARS
    absent: frozenset[str] = frozenset()

    def within(self, columns: Iterable[str]) -> "History":
        """Return the same window, marking input columns not in ``columns`` as absent."""
        value_columns = (
            history_column_name(series, year)
            for series in VALUE_SERIES
            for year in self.years
        )
        flag_columns = (
            flag_column_name(label, year)
            for label in FLAG_LABELS
            for year in self.years
        )
        return History(
            self.years,
            frozenset({*_LOT_INPUT_COLUMNS, *value_columns, *flag_columns}).difference(
                columns
            ),
        )

    @property
    def target_year(self) -> int:
        """The year whose label is predicted."""
        return self.years[-1] + 1

    @property
    def flagged_years(self) -> list[int]:
        """The years that have all three status flags."""
        return [
            year
            for year in self.years
            if self.absent.isdisjoint(
                flag_column_name(label, year) for label in FLAG_LABELS
            )
        ]

    def years_of(self, series: str) -> list[int]:
        """Return the years available for a value series."""
        return [
            year
            for year in self.years
            if history_column_name(series, year) not in self.absent
        ]

    def last(self, series: str) -> str:
        """Return the column name of a series for the window's last year."""
        return history_column_name(series, self.years[-1])


def with_base_year_as_history(labelled_lots: DataFrame) -> DataFrame:
    """Add the base year's values and label as an additional history year."""
    value_exprs = {
        history_column_name(series, BASE_YEAR): series
        for series in VALUE_SERIES
        if series in labelled_lots.columns
    }
    flag_exprs = {
        flag_column_name(label, BASE_YEAR): f"int({TARGET} <=> {quoted(label)})"
        for label in FLAG_LABELS
    }
    return labelled_lots.selectExpr("*", *aliased(value_exprs | flag_exprs))
