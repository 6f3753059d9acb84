"""Reader for sales workbooks, which are parsed one file at a time on the executors."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from lotlens.operators.spreading import ensure_parallelism
from lotlens.sources.xls import SIGNATURE as XLS_SIGNATURE
from lotlens.sources.xls import iter_xls_cells
from lotlens.sources.xlsx import iter_xlsx_cells
from lotlens.storage.workspace import materialize

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "error": pa.string(),
    }
)


def read_workbook_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``.xls`` and ``.xlsx`` files under ``directory`` into the ``sale_workbooks`` schema, plus ``file_path``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{xls,xlsx}"
    )
    file_name_expr = "substring_index(path, '/', -1) AS source_file"
    return reader.load(directory).selectExpr(
        file_name_expr, "path AS file_path", "content AS file_bytes"
    )


def parse_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Parse the first sheet of each workbook into the ``sale_sheets`` schema.

    An additional ``is_number`` column flags the cells stored as numbers. A file that cannot be fully
    parsed produces a single row with null cells and an ``error``.
    """
    path_expr = (
        "file_path"
        if "file_path" in workbooks_df.columns
        else "source_file AS file_path"
    )
    files_df = ensure_parallelism(
        workbooks_df.selectExpr("source_file", path_expr, "file_bytes")
    )
    return materialize(
        files_df.mapInArrow(
            _parse_workbook_batches, from_arrow_schema(_SHEET_ROW_SCHEMA)
        ),
        "workbook-rows",
    )


def _parse_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, path, content in zip(*batch.columns):
            file_metadata = {"source_file": name.as_py(), "file_path": path.as_py()}
            try:
                yield pa.RecordBatch.from_pylist(
                    _parse_sheet_rows(file_metadata, content.as_py()), _SHEET_ROW_SCHEMA
                )
            except MemoryError:
                raise
            except Exception as error:
                # Catch broadly: corrupt files can raise zip, zlib, XML, struct or index errors.
                error_row = {**file_metadata, "row_no": 0, "error": repr(error)}
                yield pa.RecordBatch.from_pylist([error_row], _SHEET_ROW_SCHEMA)


def _parse_sheet_rows(file_metadata: dict[str, str], content: bytes) -> list[dict]:
    """Parse a workbook's first sheet. The format is detected from the content, since extensions are often wrong."""
    cells_by_row = defaultdict(dict, {0: {}})
    cells = (
        iter_xls_cells(content)
        if content.startswith(XLS_SIGNATURE)
        else iter_xlsx_cells(content)
    )
    for row_no, column, text, is_number in cells:
        cells_by_row[row_no][column] = (text, is_number)

    rows = []
    for row_no, row in cells_by_row.items():
        padded_cells = [
            row.get(column, (None, False)) for column in range(max(row, default=-1) + 1)
        ]
        cell_values = [text for text, _ in padded_cells]
        numeric_flags = [is_number for _, is_number in padded_cells]
        rows.append(
            {
                **file_metadata,
                "row_no": row_no,
                "cells": cell_values,
                "is_number": numeric_flags,
            }
        )
    return rows
