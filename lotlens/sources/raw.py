"""Sources of raw roll and sales data: either a Parquet table or a directory of source files."""

from collections.abc import Collection
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.roll_files import read_roll_files
from lotlens.sources.sheet_exports import read_sheet_exports
from lotlens.sources.tables import read_with_schema
from lotlens.sources.workbooks import parse_workbooks, read_workbook_files


class RollFormat(StrEnum):
    """Supported input formats for roll lines."""

    TABLE = "table"
    FILES = "files"


class SalesFormat(StrEnum):
    """Supported input formats for sales sheets."""

    TABLE = "table"
    EXPORTS = "exports"
    WORKBOOKS = "workbooks"
    WORKBOOK_TABLE = "workbook-table"


@dataclass(frozen=True)
class RollSource:
    """A source of raw roll lines at ``path``."""

    path: str
    format: RollFormat = RollFormat.TABLE

    def lines(self, spark: SparkSession, skip_years: Collection[str] = ()) -> DataFrame:
        """Read the lines into the ``roll_lines`` schema, excluding fiscal years in ``skip_years``."""
        if self.format == RollFormat.FILES:
            return read_roll_files(spark, self.path, skip_years)
        lines_df = read_with_schema(spark, self.path, "roll_lines")
        return lines_df.where(~lines_df.fiscal_year.isin(list(skip_years)))


@dataclass(frozen=True)
class SalesSource:
    """A source of raw sales sheets at ``path``. ``delimiter`` applies only to exports."""

    path: str
    format: SalesFormat = SalesFormat.TABLE
    delimiter: str = ","

    def sheets(self, spark: SparkSession) -> DataFrame:
        """Read the sheet rows into the ``sale_sheets`` schema."""
        match SalesFormat(self.format):
            case SalesFormat.EXPORTS:
                return read_sheet_exports(spark, self.path, self.delimiter)
            case SalesFormat.WORKBOOKS:
                return parse_workbooks(read_workbook_files(spark, self.path))
            case SalesFormat.WORKBOOK_TABLE:
                return parse_workbooks(
                    read_with_schema(spark, self.path, "sale_workbooks")
                )
            case SalesFormat.TABLE:
                return read_with_schema(spark, self.path, "sale_sheets")
