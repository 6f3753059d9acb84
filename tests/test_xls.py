"""The binary workbook reader, on files that are put together byte by byte and made up for the tests."""

from datetime import datetime
from struct import pack

import pytest

from lotlens.ingest.jobs import load_sales_workbooks
from lotlens.ingest.queries import legacy_xls_ingest
from lotlens.sources.tables import read_table
from lotlens.sources.xls import SIGNATURE, iter_xls_cells
from tests.support import assert_same_rows, make_table

END_OF_CHAIN = 0xFFFFFFFE


def record(kind, body=b""):
    return pack("<HH", kind, len(body)) + body


def cell(kind, row, column, value):
    return record(kind, pack("<HHH", row, column, 0) + value)


def label(row, column, text):
    return cell(0x0204, row, column, pack("<HB", len(text), 0) + text.encode("latin-1"))


def section(*records):
    return record(0x0809, pack("<H14x", 0x0600)) + b"".join(records) + record(0x000A)


def xls(*sheet_records, workbook_records=b""):
    """Build a compound file with the FAT in sector 0, the directory in sector 1 and the workbook stream in 2 to 9."""
    sheet_offset = len(section(record(0x0085, bytes(8)), workbook_records))
    stream = section(
        record(0x0085, pack("<I4x", sheet_offset)), workbook_records
    ) + section(*sheet_records)
    header = SIGNATURE + pack(
        "<22xH16x8I", 9, 1, 0, 4096, END_OF_CHAIN, 0, END_OF_CHAIN, 0, 0
    )
    fat = pack("<10I", 0xFFFFFFFD, END_OF_CHAIN, *range(3, 10), END_OF_CHAIN)
    directory = (
        bytes(128)
        + pack("<64sH50xII4x", "Workbook".encode("utf-16-le"), 18, 2, 4096)
        + bytes(256)
    )
    return (
        header.ljust(512, b"\xff")
        + fat.ljust(512, b"\xff")
        + directory
        + stream.ljust(4096, b"\0")
    )


def test_decodes_all_numeric_encodings():
    rk_values = [0x3FF00000, 0x405EC001, 12345678 << 2 | 2, -1234 << 2 | 3]
    mulrk_record = record(
        0x00BD,
        pack("<HH", 0, 2)
        + b"".join(pack("<Hi", 0, rk) for rk in rk_values)
        + pack("<H", 5),
    )
    content = xls(
        mulrk_record,
        cell(0x0203, 1, 0, pack("<d", 0.1)),
        cell(0x0006, 2, 0, pack("<d8x", 250000)),
    )
    expected = {
        (0, 2): "1",
        (0, 3): "1.23",
        (0, 4): "12345678",
        (0, 5): "-12.34",
        (1, 0): "0.1",
        (2, 0): "250000",
    }
    assert list(iter_xls_cells(content)) == [
        (*position, text, True) for position, text in expected.items()
    ]


def test_decodes_shared_strings_with_rich_text_or_encoding_change_in_continue_record():
    sst_records = record(0x00FC, pack("<II", 3, 3) + pack("<HB", 4, 0) + b"ab")
    sst_records += record(
        0x003C,
        b"\x01" + "жé".encode("utf-16-le") + pack("<HBH", 4, 8, 2) + b"bold" + bytes(4),
    )
    sst_records += record(0x003C, bytes(4) + pack("<HB", 4, 0) + b"last")
    content = xls(
        *(cell(0x00FD, 0, index, pack("<I", index)) for index in range(3)),
        workbook_records=sst_records,
    )
    assert [text for _, _, text, _ in iter_xls_cells(content)] == [
        "abжé",
        "bold",
        "last",
    ]


def test_reads_formula_strings_and_skips_embedded_charts():
    formula = cell(0x0006, 3, 1, bytes(6) + b"\xff\xff" + bytes(8)) + record(
        0x0207, pack("<HB", 2, 0) + b"4B"
    )
    content = xls(section(label(9, 9, "chart")), formula, label(4, 0, "café"))
    assert list(iter_xls_cells(content)) == [(3, 1, "4B", False), (4, 0, "café", False)]


def test_rejects_truncated_and_encrypted_files():
    for content in (
        xls()[:700],
        xls()[:2000],
        xls()[:-1],
        xls(workbook_records=record(0x002F, bytes(6))),
    ):
        with pytest.raises(ValueError):
            list(iter_xls_cells(content))


def test_loads_sales_from_xls_workbook(spark, tmp_path):
    values = {
        "BOROUGH": 4,
        "BLOCK": 12,
        "LOT": 7,
        "SALE\nPRICE": 250000,
        "SALE DATE": 42005,
    }
    header_cells = [label(2, column, name) for column, name in enumerate(values)]
    data_cells = [
        cell(0x0203, 3, column, pack("<d", value))
        for column, value in enumerate(values.values())
    ]
    workbook = {
        "source_file": "2015_east.xls",
        "file_bytes": xls(*header_cells, *data_cells),
    }
    sales_df = load_sales_workbooks(
        make_table(spark, "sale_workbooks", [workbook]), str(tmp_path)
    )
    expected = [("4000120007", 250000.0, datetime(2015, 1, 1))]
    assert_same_rows(
        sales_df.select("bbl", "sale_price", "sale_date").collect(), expected
    )


def test_formats_numbers_without_scientific_notation():
    content = xls(
        *(
            cell(0x0203, 0, column, pack("<d", number))
            for column, number in enumerate((1e16, 2.5e-7, -0.0))
        )
    )
    assert [text for _, _, text, _ in iter_xls_cells(content)] == [
        "10000000000000000",
        "0.00000025",
        "0",
    ]


def test_ingests_sample_workbooks_and_skips_truncated_files(spark, data_dir):
    sales = legacy_xls_ingest(spark, data_dir).collect()
    workbooks = read_table(spark, data_dir, "legacy_workbooks").collect()
    truncated_files = {name for name, content in workbooks if len(content) % 512}
    assert sales and not truncated_files & {sale.source_file for sale in sales}
    assert all(
        sale.sale_price > 10_000 and 2015 <= sale.sale_year <= 2017 for sale in sales
    )
    assert sum(
        sale.sale_date.year == sale.sale_year for sale in sales if sale.sale_date
    ) > 0.8 * len(sales)
