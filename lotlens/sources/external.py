"""Reader for user-supplied Parquet tables, which may have been written by other tools."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from lotlens.sources.tables import TABLE_SCHEMAS
from lotlens.storage.workspace import materialize

logger = logging.getLogger(__name__)


def read_external(spark: SparkSession, path: str, like: str) -> DataFrame:
    """Read the table at ``path`` and conform it to the schema of table ``like`` where possible.

    Column names are normalized (``SALE PRICE`` to ``sale_price``), known columns are cast to their declared types, and
    extra columns are kept. Apart from ``row_id``, missing columns are not added, so that jobs can detect their absence.
    """
    schema = TABLE_SCHEMAS[like]
    raw_df = spark.read.parquet(path)
    df = raw_df.toDF(
        *(re.sub(r"\W+", "_", name.strip().lower()) for name in raw_df.columns)
    )
    casts = {
        name: df[name].try_cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    df = df.withColumns(casts)
    if "row_id" not in schema or "row_id" in df.columns:
        return df
    if "record_id" in df.columns:
        return df.withColumnRenamed("record_id", "row_id")
    logger.warning(
        "%s has no row_id, so its rows are numbered as read and draws depend on its file layout",
        path,
    )
    return materialize(
        df.selectExpr("monotonically_increasing_id() AS row_id", "*"), "numbered"
    )
