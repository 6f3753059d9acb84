"""Helpers for small result tables whose size depends on the model, not on the data volume."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotlens.schema import to_ddl
from lotlens.storage import files


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from Python rows, using Arrow so that Spark does not need Python workers."""
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report to a directory as a single CSV file with a header, preserving row order."""
    files.create_overwrite_writer(df.coalesce(1), path).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a report written by :func:`write_csv`."""
    return spark.read.csv(
        path, schema=to_ddl(column_types), header=True, escape='"', multiLine=True
    )
