"""Panel queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.panel import history
from lotlens.panel.jobs import merge_panel
from lotlens.sources.tables import read_table
from lotlens.storage.workspace import scratch_path


def panel_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current record with its lot's assessed, land and market values for the previous six years."""
    return merge_panel(
        read_table(spark, data_dir, "assessments"), scratch_path(spark, "panel")
    )


def panel_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history year's coverage of the current lots."""
    return history.compute_year_coverage(read_table(spark, data_dir, "assessments"))


def repeated_lot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lots duplicated within a year and whether their records conflict."""
    return history.find_duplicate_lots(read_table(spark, data_dir, "assessments"))


def yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's year-over-year changes in assessed value directly from the yearly records."""
    return history.compute_assessment_changes(
        read_table(spark, data_dir, "assessments")
    )
