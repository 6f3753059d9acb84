"""Schemas and readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from lotlens.functions.labels import HAS_LABEL
from lotlens.schema import (
    CLASSES,
    FLAG_COLUMNS,
    HISTORY_COLUMNS,
    RECORD_COLUMNS,
    SALE_COLUMNS,
    TARGET,
    to_ddl,
    probability_column,
)

TABLE_SCHEMAS = {
    "roll_lines": {
        "source_file": "string",
        "line_no": "bigint",
        "line_text": "string",
        "fiscal_year": "string",
        "tax_year": "string",
        "file_kind": "string",
    },
    "sale_sheets": {
        "source_file": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "sale_workbooks": {"source_file": "string", "file_bytes": "binary"},
    "legacy_workbooks": {"source_file": "string", "file_bytes": "binary"},
    "assessments": {"record_id": "bigint", **RECORD_COLUMNS},
    "lot_panel": {"row_id": "bigint", **RECORD_COLUMNS, **HISTORY_COLUMNS},
    "labeled_lots": {
        "row_id": "bigint",
        **RECORD_COLUMNS,
        **HISTORY_COLUMNS,
        **FLAG_COLUMNS,
        TARGET: "string",
    },
    "property_sales": SALE_COLUMNS,
    "holdout_scores": {
        "case_id": "bigint",
        "model_name": "string",
        "fold": "int",
        "actual": "string",
        **{probability_column(label): "double" for label in CLASSES},
    },
    "search_checkpoints": {
        "save_id": "bigint",
        "model_key": "string",
        "saved_at": "timestamp_ntz",
        "body": "string",
    },
    "lot_lookups": {
        "request_id": "bigint",
        "asked_at": "timestamp_ntz",
        "bbl_text": "string",
    },
    "search_space": {
        "model_family": "string",
        "param": "string",
        "param_value": "double",
    },
    "boroughs": {"boro": "bigint", "boro_name": "string"},
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_known_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lots labelled with one of the three classes. All modelling uses this population."""
    return read_table(spark, data_dir, "labeled_lots").where(HAS_LABEL)
