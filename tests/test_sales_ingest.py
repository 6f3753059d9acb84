"""Loading sales from sheet rows, exports and workbooks. The sales and broken files are made up for the tests."""

import csv
import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lotlens.ingest import queries, sql
from lotlens.ingest.jobs import (
    UNREADABLE_REPORT_PATH,
    NoReadableSalesError,
    load_sales,
    load_sales_workbooks,
)
from lotlens.ingest.sales import describe_headers
from lotlens.sources.raw import SalesFormat, SalesSource
from lotlens.sources.tables import read_table
from lotlens.sources.xlsx import iter_xlsx_cells
from tests.rows import SHEET_HEADER, make_sheet_rows, xlsx, make_xlsx_from_xml
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    counted_jobs,
    settings,
    make_table,
    write_tables,
)

WORKBOOK_ROWS = [
    ["Sales"],
    [],
    [*SHEET_HEADER, None, "ADDRESS", "ZIP CODE"],
    [1, 12, 7, " 4B ", 250000, 43831.5, None, " 1 Café & Co ", 17],
    [1, 12, 8, None, 10001, "12/31/2019"],
    [1, 12, 9, None, 10001, "43831"],
    [1, 12, 10, None, 10000, 43831],
]


@pytest.mark.parametrize("shared", [True, False])
def test_parses_sales_from_workbook_cells(spark, tmp_path, caplog, shared):
    content = xlsx(WORKBOOK_ROWS, shared)
    (tmp_path / "2020 east.xlsx").write_bytes(content)
    (tmp_path / "2021_cut_off.xlsx").write_bytes(content[:-30])
    (tmp_path / "notes.xlsx").write_bytes(content)

    sales_df = load_sales(
        SalesSource(str(tmp_path), SalesFormat.WORKBOOKS).sheets(spark),
        f"{tmp_path}/out",
    )
    assert_same_rows(
        sales_df.select(
            "bbl", "apartment_number", "sale_date", "address", "zip_code", "source_file"
        ).collect(),
        [
            (
                "1000120007",
                "4B",
                datetime(2020, 1, 1, 12),
                " 1 Café & Co ",
                "17",
                "2020 east.xlsx",
            ),
            ("1000120008", "", datetime(2019, 12, 31), None, None, "2020 east.xlsx"),
            ("1000120009", "", None, None, None, "2020 east.xlsx"),
        ],
    )
    assert re.search(
        "unreadable sales file: source_file=2021_cut_off.xlsx, .*error=BadZipFile",
        caplog.text,
    )
    assert "no sales file has the columns NEIGHBORHOOD" in caplog.text


def test_xlsx_parser_handles_missing_cell_references_and_rich_text():
    rows_xml = """<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>text</v></c></row>
              <row r="5"><c r="AB5"><v>1.50</v></c></row><row><c t="e"><v>#N/A</v></c></row>"""
    shared_strings_xml = (
        "<si><r><rPr/><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>"
    )
    expected = [
        (0, 0, "two runs", False),
        (0, 2, "text", False),
        (4, 27, "1.50", True),
        (5, 0, "#N/A", False),
    ]
    assert (
        list(iter_xlsx_cells(make_xlsx_from_xml(rows_xml, shared_strings_xml)))
        == expected
    )


def test_load_fails_when_only_workbook_is_partially_corrupt(spark, tmp_path):
    with zipfile.ZipFile(io.BytesIO(xlsx(WORKBOOK_ROWS, shared=False))) as archive:
        rows_xml = re.search(
            "<sheetData>(.*)</sheetData>",
            archive.read("xl/worksheets/sheet1.xml").decode(),
        )[1]
    corrupt_workbook = {
        "source_file": "2020_east.xlsx",
        "file_bytes": make_xlsx_from_xml(rows_xml + "<row>"),
    }
    with pytest.raises(NoReadableSalesError):
        load_sales_workbooks(
            make_table(spark, "sale_workbooks", [corrupt_workbook]), str(tmp_path)
        )


def test_readable_sheet_without_sales_returns_empty_result(spark, tmp_path):
    assert load_sales(
        make_table(
            spark, "sale_sheets", make_sheet_rows("2020_east.xlsx", [["Sales"]])
        ),
        str(tmp_path),
    ).isEmpty()


def extract_rows_with_regex(file_name, content):
    """Extract sheet rows from a sample workbook with regexes, independently of the XLSX parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = re.findall(
        r"<t[^>]*>([^<]*)</t>", archive.read("xl/sharedStrings.xml").decode()
    )
    cell_pattern = r'<c r="([A-Z])(\d+)"([^>]*)>(?:<v>|<is><t[^>]*>)([^<]*)<'
    rows = defaultdict(lambda: [None] * 26)
    date_column = None
    for column_letter, row_number, attrs, value in re.findall(
        cell_pattern, archive.read("xl/worksheets/sheet1.xml").decode()
    ):
        text = html.unescape(shared_strings[int(value)] if 't="s"' in attrs else value)
        if text.upper().split() == ["SALE", "DATE"]:
            date_column = column_letter
        elif column_letter == date_column and "t=" not in attrs:
            text = str(datetime(1899, 12, 30) + timedelta(days=float(text)))
        rows[int(row_number) - 1][ord(column_letter) - 65] = text
    return [
        {"source_file": file_name, "row_no": row_no, "cells": cells}
        for row_no, cells in rows.items()
    ]


def test_workbook_ingest_matches_sql_on_extracted_rows(spark, data_dir, tmp_path):
    workbooks = read_table(spark, data_dir, "sale_workbooks").collect()
    valid_workbooks = [
        (file_name, content)
        for file_name, content in workbooks
        if zipfile.is_zipfile(io.BytesIO(content))
    ]
    export_dir = write_tables(
        spark,
        tmp_path,
        sale_sheets=[
            row
            for workbook in valid_workbooks
            for row in extract_rows_with_regex(*workbook)
        ],
    )
    assert len(valid_workbooks) < len(workbooks)
    assert_matches_sql(
        queries.sales_workbook_ingest(spark, data_dir), export_dir, sql.SALES_INGEST
    )


def test_delimited_export_ingest_matches_sql(spark, data_dir, tmp_path, caplog):
    for row in (
        read_table(spark, data_dir, "sale_sheets")
        .orderBy("source_file", "row_no")
        .collect()
    ):
        with open(
            tmp_path / f"{row.source_file}.csv", "a", newline="", encoding="utf-8"
        ) as csv_file:
            if row.cells is not None:
                csv.writer(csv_file, delimiter=";", lineterminator="\n").writerow(
                    [*row.cells, None, None]
                )

    sheets_df = SalesSource(str(tmp_path), SalesFormat.EXPORTS, delimiter=";").sheets(
        spark
    )
    assert_matches_sql(
        load_sales(sheets_df, f"{tmp_path}/out"), data_dir, sql.SALES_INGEST
    )
    assert "skipping unreadable sales file" in caplog.text


def collect_sales(spark, base_dir, sales_format):
    sales_df = load_sales(
        SalesSource(f"{base_dir}/in", sales_format).sheets(spark), f"{base_dir}/out"
    )
    return sales_df.select("source_file", "bbl", "sale_price").collect()


def put(base_dir, relative_path, content):
    path = base_dir / "in" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def as_csv(rows):
    return "".join(",".join(map(str, row)) + "\n" for row in rows).encode()


def test_exports_support_wide_rows_dotted_file_names_and_blank_lines(spark, tmp_path):
    key_columns = ["BOROUGH", "BLOCK", "LOT"]
    padding = [""] * 296
    put(
        tmp_path,
        "2019_st.george + co.csv",
        as_csv([[*key_columns, "SALE PRICE"], [5, 1, 2, 200_000]]),
    )
    put(
        tmp_path,
        "2020_wide.xls.csv",
        as_csv([[*key_columns, *padding, "SALE PRICE"], [1, 2, 3, *padding, 1e5]]),
    )
    put(
        tmp_path,
        "2021_blank.csv",
        as_csv([["Sales"], [], [], [], [*key_columns, "SALE PRICE"], [2, 1, 1, 3e5]]),
    )
    assert sorted(collect_sales(spark, tmp_path, SalesFormat.EXPORTS)) == [
        ("2019_st.george + co.xlsx", "5000010002", 200_000),
        ("2020_wide.xls", "1000020003", 100_000),
        ("2021_blank.xlsx", "2000010001", 300_000),
    ]
    headers_df = describe_headers(
        SalesSource(f"{tmp_path}/in", SalesFormat.EXPORTS).sheets(spark)
    )
    assert headers_df.where("source_file = '2021_blank.xlsx'").first().header_row == 4


@pytest.mark.parametrize(
    ("kind", "ending", "encode"),
    [(SalesFormat.EXPORTS, "csv", as_csv), (SalesFormat.WORKBOOKS, "xlsx", xlsx)],
)
def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path, kind, ending, encode
):
    put(
        tmp_path,
        f"a/2021_sales.{ending}",
        encode([["BOROUGH", "BLOCK", "LOT", "SALE PRICE"], [1, 7, 70, 100_000]]),
    )
    put(
        tmp_path,
        f"b/2021_sales.{ending}",
        encode([["BOROUGH", "LOT", "BLOCK", "SALE PRICE"], [2, 50, 5, 200_000]]),
    )
    assert sorted(row.bbl for row in collect_sales(spark, tmp_path, kind)) == [
        "1000070070",
        "2000050050",
    ]


def test_reports_all_corrupt_files_with_job_count_independent_of_partitions(
    spark, tmp_path
):
    # Synthetic workbooks that are intentionally corrupt.
    workbooks = [
        {"source_file": f"2020_{i}.xlsx", "file_bytes": b"broken"} for i in range(24)
    ]
    workbooks.append(
        {"source_file": "2020_good.xlsx", "file_bytes": xlsx(WORKBOOK_ROWS)}
    )

    def count_jobs(n_partitions):
        # Disable AQE, which can add or skip a job depending on which stage finishes first.
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}), counted_jobs(
            spark
        ) as jobs:
            load_sales_workbooks(
                make_table(spark, "sale_workbooks", workbooks).repartition(
                    n_partitions
                ),
                str(tmp_path),
            )
        return len(jobs)

    assert count_jobs(24) == count_jobs(2)
    errors = [
        row.error
        for row in spark.read.parquet(f"{tmp_path}/{UNREADABLE_REPORT_PATH}").collect()
    ]
    assert len(errors) == 24 and all("BadZipFile" in error for error in errors)
