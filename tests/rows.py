"""Factories for synthetic rows of each table, with defaults that tests can override."""

import io
import json
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

from lotlens.ingest.rolls import (
    KEY_FIELDS,
    MEASURE_FIELDS,
    RECORD_TYPE_FIELD,
    TEXT_FIELDS,
)
from lotlens.schema import FLAG_COLUMNS

SHEET_HEADER = [
    "BOROUGH",
    "BLOCK",
    "LOT",
    "APARTMENT NUMBER",
    "SALE PRICE",
    "SALE DATE",
]

_FIELD_POSITIONS = {
    "rectype": RECORD_TYPE_FIELD,
    **KEY_FIELDS,
    **MEASURE_FIELDS,
    **TEXT_FIELDS,
}
_DEFAULT_RECORD = {
    "boro": 1,
    "block": 1,
    "lot": 1,
    "fiscal_year": "FY2026",
    "tax_year": "2025/26",
    "bldg_class": "A1",
    "fintaxclass": "1",
    "gross_sqft": 1000.0,
    "finacttot": 100_000.0,
    "yrbuilt": 1950.0,
}


def make_roll_line(n_fields=140, **fields):
    """Build a tab-delimited roll line. Record type and key fields default to 1; the others default to empty."""
    values = [""] * max(n_fields, 140)
    for name, value in {
        "rectype": "1",
        "boro": "1",
        "block": "1",
        "lot": "1",
        **fields,
    }.items():
        values[_FIELD_POSITIONS[name] - 1] = str(value)
    return "\t".join(values[:n_fields])


def make_roll_file_rows(year, file_kind, lines, name=None):
    """Build the ``roll_lines`` rows for one source file."""
    file_metadata = {
        "source_file": name or f"roll_fy{year}_{file_kind}.txt",
        "fiscal_year": f"FY{year}",
        "tax_year": f"{year - 1}/{year % 100}",
        "file_kind": file_kind,
    }
    return [
        {**file_metadata, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_sheet_rows(name, rows):
    """Build the ``sale_sheets`` rows for one source file."""
    return [
        {"source_file": name, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows)
    ]


def xlsx(rows, shared=True):
    """Build an XLSX workbook from rows of strings and numbers, omitting None cells and empty rows."""
    shared_strings = []

    def make_cell_xml(address, value):
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_no, row in enumerate(rows, 1):
        cells = "".join(
            make_cell_xml(f"{chr(65 + i)}{row_no}", value)
            for i, value in enumerate(row)
            if value is not None
        )
        rows_xml += f'<row r="{row_no}">{cells}</row>' if cells else ""
    return make_xlsx_from_xml(rows_xml, "".join(shared_strings))


def make_xlsx_from_xml(rows, shared_strings=""):
    """Build an XLSX workbook from the XML of its rows and shared strings."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        first_sheet = (
            f'<worksheet xmlns="urn:test"><sheetData>{rows}</sheetData></worksheet>'
        )
        archive.writestr("xl/worksheets/sheet1.xml", first_sheet)
        if shared_strings:
            archive.writestr(
                "xl/sharedStrings.xml", f'<sst xmlns="urn:other">{shared_strings}</sst>'
            )
    return buffer.getvalue()


def record(record_id, year, bbl, **overrides):
    """Build an ``assessments`` row."""
    return {
        **_DEFAULT_RECORD,
        "record_id": record_id,
        "bbl": bbl,
        "fiscal_year": f"FY{year}",
        **overrides,
    }


def make_panel_lot(row_id, **overrides):
    """Build a ``lot_panel`` row."""
    return {**_DEFAULT_RECORD, "row_id": row_id, "bbl": f"1{row_id:09d}", **overrides}


def make_labelled_lot(row_id, **overrides):
    """Build a ``labeled_lots`` row."""
    return make_panel_lot(
        row_id,
        **{
            **dict.fromkeys(FLAG_COLUMNS, 0),
            "target_2026": "fairly_valued",
            **overrides,
        },
    )


def sale(bbl, price, year, date=None, **overrides):
    """Build a ``property_sales`` row."""
    key = {
        "bbl": bbl,
        "borough": 1,
        "block": 1,
        "lot": 1,
        "source_file": f"{year}_east.xlsx",
    }
    return {
        **key,
        "sale_price": float(price),
        "sale_year": year,
        "sale_date": date,
        **overrides,
    }


def make_search_state_json(candidates, trials=()):
    """Serialize a hyperparameter search's candidates and (params, score) pairs to JSON."""
    return json.dumps(
        {
            "candidates": candidates,
            "evaluated": [{"params": p, "score": s} for p, s in trials],
        }
    )


def make_search_checkpoint(save_id, model_key, body):
    """Build a ``search_checkpoints`` row."""
    return {
        "save_id": save_id,
        "model_key": model_key,
        "saved_at": datetime(2026, 1, 1),
        "body": body,
    }
