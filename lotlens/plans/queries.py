"""The full rebuild pipeline, exposed as a query over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.plans.rebuild import RebuildPipeline
from lotlens.sources.raw import RollSource, SalesSource
from lotlens.sources.tables import table_path
from lotlens.storage.workspace import scratch_path


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features from raw roll lines and sales sheets for all lots with a known class."""
    roll_source = RollSource(table_path(data_dir, "roll_lines"))
    sales_source = SalesSource(table_path(data_dir, "sale_sheets"))
    return (
        RebuildPipeline(
            spark, roll_source, sales_source, scratch_path(spark, "rebuild")
        )
        .run()
        .rows.drop("row_id")
    )
