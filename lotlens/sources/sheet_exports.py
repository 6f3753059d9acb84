"""Reader for sales sheets exported as delimited text.

Spark's CSV reader requires a fixed column count and skips blank lines, but a sheet can have any number of columns and
its header is located by row number. Like workbooks, exports are therefore parsed one file at a time on the executors.
"""

import csv
import io
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lotlens.functions.expressions import quoted
from lotlens.functions.text import extract_file_name
from lotlens.storage.files import list_input_files
from lotlens.storage.workspace import materialize

# Spark formats the URI scheme prefix inconsistently for the same file.
_URI_SCHEME_PATTERN = quoted(r"\A\w+:/+")
_SHEET_ROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "row_no": pa.int64(), "cells": pa.list_(pa.string())}
)
_ROWS_PER_BATCH = 10_000


def read_sheet_exports(
    spark: SparkSession, directory: str, delimiter: str = ","
) -> DataFrame:
    """Read the ``.csv``, ``.tsv`` and ``.txt`` files under ``directory`` into the ``sale_sheets`` schema.

    ``file_path`` distinguishes files with the same name. Quoted cells may contain line breaks, and a blank line becomes
    a row with no cells. An empty or unreadable file produces a single row with null cells and an ``error``.
    """

    def parse_export_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for path, content in zip(*batch.columns):
                text_stream = io.TextIOWrapper(
                    io.BytesIO(content.as_py()), "utf-8-sig", "replace", newline=""
                )
                for rows in batched(
                    enumerate(csv.reader(text_stream, delimiter=delimiter)),
                    _ROWS_PER_BATCH,
                ):
                    cells = [[cell or None for cell in row] for _, row in rows]
                    yield pa.record_batch(
                        [
                            pa.repeat(path, len(rows)),
                            [row_no for row_no, _ in rows],
                            cells,
                        ],
                        _SHEET_ROW_SCHEMA,
                    )

    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter="*.{csv,tsv,txt}",
        ignoreCorruptFiles=True,
    )
    exports_df = reader.format("binaryFile").load(directory)
    contents_df = exports_df.selectExpr(
        f"regexp_replace(_metadata.file_path, {_URI_SCHEME_PATTERN}, '') AS file_path",
        "content",
    )
    parsed_df = materialize(
        contents_df.mapInArrow(
            parse_export_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
        ),
        "sheets",
    )

    input_files_df = list_input_files(exports_df).selectExpr(
        f"regexp_replace(file_path, {_URI_SCHEME_PATTERN}, '') AS file_path"
    )
    unreadable_df = input_files_df.join(
        parsed_df.where("row_no = 0"), "file_path", "left_anti"
    )
    unreadable_df = unreadable_df.selectExpr(
        "*", "0L AS row_no", "'the file is empty or cannot be fetched' AS error"
    )
    return parsed_df.unionByName(unreadable_df, allowMissingColumns=True).selectExpr(
        f"{_workbook_name_expr()} AS source_file", "*"
    )


def _workbook_name_expr() -> str:
    """Derive an export's workbook name: 2019_east.xls.csv -> 2019_east.xls, 2019_st.ann.csv -> 2019_st.ann.xlsx."""
    stem = f"regexp_replace({extract_file_name('file_path')}, '[.][a-z]+$', '')"
    return f"IF({stem} RLIKE '[.]xlsx?([.]|$)', {stem}, concat({stem}, '.xlsx'))"
