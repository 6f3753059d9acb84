"""Ingestion and audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.ingest import jobs, rolls, sales
from lotlens.ingest.roll_store import RollStore
from lotlens.schema import RECORD_COLUMNS
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path


def roll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated, typed records for every fiscal year that has both file kinds."""
    output_path = scratch_path(spark, "rolls")
    jobs.load_rolls(read_table(spark, data_dir, "roll_lines"), output_path)
    return RollStore(spark, output_path).read().select(*RECORD_COLUMNS)


def roll_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each roll file by validation status."""
    return jobs.audit_rolls(
        read_table(spark, data_dir, "roll_lines"), scratch_path(spark, "quarantine")
    )


def roll_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and invalid values for each numeric measure."""
    lines = read_table(spark, data_dir, "roll_lines")
    return rolls.audit_numbers(
        rolls.validate_lines(lines, rolls.materialize_file_metadata(lines))
    )


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned market sales from the exported sheets."""
    return jobs.load_sales(
        read_table(spark, data_dir, "sale_sheets"), scratch_path(spark, "sales")
    )


def sales_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned market sales from the readable workbooks."""
    return jobs.load_sales_workbooks(
        read_table(spark, data_dir, "sale_workbooks"), scratch_path(spark, "sales")
    )


def legacy_xls_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned market sales from legacy ``.xls`` workbooks, reading only the first sheet of each complete file."""
    return jobs.load_sales_workbooks(
        read_table(spark, data_dir, "legacy_workbooks"), scratch_path(spark, "sales")
    )


def sales_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's header row, normalized column names and missing expected columns."""
    return sales.describe_headers(read_table(spark, data_dir, "sale_sheets"))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of cleaned sales by year, key length and missing value."""
    return sales.profile_sales_quality(read_table(spark, data_dir, "property_sales"))
