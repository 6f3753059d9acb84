"""Cell parser for the first sheet of an ``.xlsx`` workbook (a zip archive of XML parts)."""

import io
import zipfile
from collections.abc import Iterator
from functools import reduce
from xml.etree import ElementTree

_FIRST_SHEET = "xl/worksheets/sheet1.xml"
_SHARED_STRINGS = "xl/sharedStrings.xml"
_MAX_COLUMNS = 16_384


def iter_xlsx_cells(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield (row, column, text, is_number) for each populated cell, zero-indexed. XML namespaces are ignored."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        has_shared_strings = _SHARED_STRINGS in archive.namelist()
        shared_strings = (
            dict(
                enumerate(
                    map(_extract_text, _iter_elements(archive, _SHARED_STRINGS, "si"))
                )
            )
            if has_shared_strings
            else {}
        )
        row_no = -1
        for row in _iter_elements(archive, _FIRST_SHEET, "row"):
            row_no = int(row.get("r", row_no + 2)) - 1
            column = -1
            for cell in row:
                column = (
                    _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
                )
                cell_type = cell.get("t", "n")
                for child in cell:
                    if _local_name(child) == "is":
                        yield row_no, column, _extract_text(child), False
                    elif _local_name(child) == "v" and child.text is not None:
                        yield row_no, column, (
                            shared_strings[int(child.text)]
                            if cell_type == "s"
                            else child.text
                        ), cell_type == "n"


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements named ``tag`` from an XML part, clearing each after use to free memory."""
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element) == tag:
                yield element
                element.clear()


def _extract_text(string: ElementTree.Element) -> str:
    """Return the text of a string element, concatenating rich text runs and ignoring phonetic hints."""
    fragments = (
        _extract_text(child) if _local_name(child) == "r" else child.text
        for child in string
        if _is_text(child)
    )
    return "".join(fragment or "" for fragment in fragments)


def _is_text(element: ElementTree.Element) -> bool:
    return _local_name(element) in ("t", "r")


def _parse_column_index(address: str) -> int:
    """Return the zero-based column index of a cell address such as ``AB12``."""
    column = reduce(
        lambda acc, letter: acc * 26 + ord(letter) - 64,
        address.rstrip("0123456789").upper(),
        0,
    )
    if not 1 <= column <= _MAX_COLUMNS:
        raise ValueError(f"bad cell address {address!r}")
    return column - 1
