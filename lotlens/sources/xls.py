"""Cell parser for the first sheet of a binary ``.xls`` workbook (Excel 97 to 2003).

Binary layouts and record type IDs follow the published [MS-CFB] and [MS-XLS] specifications.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import takewhile
from struct import iter_unpack, pack, unpack, unpack_from

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
_LAST_SECTOR_NO = 0xFFFFFFFA

# BIFF record types handled by the parser.
_BOF = 0x0809
_EOF = 0x000A
_CONTINUE = 0x003C
_SHEET = 0x0085
_SHARED_STRINGS = 0x00FC
_PASSWORD = 0x002F
_DATE_SYSTEM = 0x0022
_SHARED_LABEL = 0x00FD
_LABEL = 0x0204
_NUMBER = 0x0203
_RK = 0x027E
_MULRK = 0x00BD
_FORMULA = 0x0006
_FORMULA_TEXT = 0x0207

# String header flags.
_HAS_WIDE_CHARACTERS = 1
_HAS_PHONETICS = 4
_HAS_FORMATTING = 8


def iter_xls_cells(content: bytes) -> Iterator[tuple[int, int, str, bool]]:
    """Yield (row, column, text, is_number) for each text or numeric cell. Indexes are zero-based."""
    stream = _read_workbook_stream(content)
    shared_strings = []
    sheet_offsets = []
    for record_type, fragments in _records(stream, 0):
        if record_type == _PASSWORD or (
            record_type == _DATE_SYSTEM and fragments[0][0]
        ):
            raise ValueError(
                "encrypted workbooks and those that count days from 1904 are not supported"
            )
        if record_type == _SHEET and fragments[0][5] == 0:
            sheet_offsets.append(unpack_from("<I", fragments[0])[0])
        elif record_type == _SHARED_STRINGS:
            shared_strings = list(
                _decode_strings(fragments, 8, unpack_from("<I", fragments[0], 4)[0])
            )

    row = column = 0
    for record_type, fragments in _records(stream, sheet_offsets[0]):
        payload = fragments[0]
        if record_type in (_SHARED_LABEL, _LABEL, _NUMBER, _RK, _MULRK, _FORMULA):
            row, column = unpack_from("<HH", payload)
        if record_type == _SHARED_LABEL:
            yield row, column, shared_strings[unpack_from("<I", payload, 6)[0]], False
        elif record_type in (_LABEL, _FORMULA_TEXT):
            yield row, column, next(
                _decode_strings(fragments, 6 if record_type == _LABEL else 0, 1)
            ), False
        elif record_type == _NUMBER or (
            record_type == _FORMULA and payload[12:14] != b"\xff\xff"
        ):
            yield row, column, _format_number(unpack_from("<d", payload, 6)[0]), True
        elif record_type in (_RK, _MULRK):
            for i in range((len(payload) - 4) // 6):
                yield row, column + i, _format_number(
                    _decode_rk_number(unpack_from("<i", payload, 6 + 6 * i)[0])
                ), True


def _read_workbook_stream(content: bytes) -> bytes:
    """Extract the ``Workbook`` stream from a compound file by following its file allocation table (FAT)."""
    sector_size = 1 << unpack_from("<H", content, 30)[0]
    (
        directory_start,
        _,
        mini_stream_cutoff,
        mini_fat_start,
        _,
        difat_sector,
        n_difat_sectors,
    ) = unpack_from("<7I", content, 48)
    sectors = content[sector_size:]

    fat_sectors = _unpack_uint32s(content[76:512])
    for _ in range(min(n_difat_sectors, len(sectors) // sector_size)):
        *difat_entries, difat_sector = _unpack_uint32s(
            sectors[difat_sector * sector_size : (difat_sector + 1) * sector_size]
        )
        fat_sectors += difat_entries
    used_fat_sectors = takewhile(
        lambda sector_no: sector_no <= _LAST_SECTOR_NO, fat_sectors
    )
    fat = _unpack_uint32s(
        b"".join(
            sectors[sector_no * sector_size : (sector_no + 1) * sector_size]
            for sector_no in used_fat_sectors
        )
    )

    entries = list(
        iter_unpack(
            "<64sH50xII4x",
            _read_sector_chain(sectors, sector_size, fat, directory_start),
        )
    )
    streams = {
        name[: max(name_length - 2, 0)].decode("utf-16-le"): location
        for name, name_length, *location in entries
    }
    start_sector, stream_size = streams["Workbook"]
    if stream_size >= mini_stream_cutoff:
        stream = _read_sector_chain(sectors, sector_size, fat, start_sector)
    else:
        mini_fat = _unpack_uint32s(
            _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
        )
        stream = _read_sector_chain(
            _read_sector_chain(sectors, sector_size, fat, entries[0][2]),
            64,
            mini_fat,
            start_sector,
        )
    if len(stream) < stream_size:
        raise ValueError("the workbook is cut off")
    return stream[:stream_size]


def _unpack_uint32s(data: bytes) -> list[int]:
    return [value for (value,) in iter_unpack("<I", data)]


def _read_sector_chain(
    sectors: bytes, sector_size: int, fat: Sequence[int], sector_no: int
) -> bytes:
    chunks = []
    while sector_no <= _LAST_SECTOR_NO:
        if len(chunks) > len(fat) or sector_no * sector_size >= len(sectors):
            raise ValueError("broken sector chain")
        chunks.append(sectors[sector_no * sector_size : (sector_no + 1) * sector_size])
        sector_no = fat[sector_no]
    return b"".join(chunks)


def _records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the type and payload fragments (including CONTINUE data) of each record in a substream, skipping charts."""
    depth = 0
    while True:
        record_type = unpack_from("<H", stream, offset)[0]
        fragments = []
        while not fragments or stream[offset : offset + 2] == pack("<H", _CONTINUE):
            length = unpack_from("<H", stream, offset + 2)[0]
            fragments.append(stream[offset + 4 : offset + 4 + length])
            offset += 4 + length
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth < 1:
            return
        if depth == 1:
            yield record_type, fragments


def _decode_strings(
    fragments: Sequence[bytes], offset: int, count: int
) -> Iterator[str]:
    """Decode ``count`` strings. A string that spans fragments has a new character width flag in each continuation."""
    fragment_iter = iter(fragments)
    fragment = next(fragment_iter)
    for _ in range(count):
        while offset >= len(fragment):
            offset -= len(fragment)
            fragment = next(fragment_iter)
        remaining_chars, flags = unpack_from("<HB", fragment, offset)
        offset += 3
        bytes_to_skip = 0
        if flags & _HAS_FORMATTING:
            bytes_to_skip += 4 * unpack_from("<H", fragment, offset)[0]
            offset += 2
        if flags & _HAS_PHONETICS:
            bytes_to_skip += unpack_from("<I", fragment, offset)[0]
            offset += 4
        utf16_bytes = b""
        while remaining_chars:
            if offset >= len(fragment):
                fragment = next(fragment_iter)
                flags = fragment[0]
                offset = 1
            char_width = 2 if flags & _HAS_WIDE_CHARACTERS else 1
            chunk = fragment[offset : offset + remaining_chars * char_width]
            utf16_bytes += (
                chunk
                if char_width == 2
                else chunk.decode("latin-1").encode("utf-16-le")
            )
            offset += len(chunk)
            remaining_chars -= len(chunk) // char_width
        offset += bytes_to_skip
        yield utf16_bytes.decode("utf-16-le", "replace")


def _decode_rk_number(packed: int) -> float:
    """Decode an RK value: a 30-bit integer or the high 30 bits of a double, optionally divided by 100."""
    number = packed >> 2 if packed & 2 else unpack("<d", pack("<ii", 0, packed & ~3))[0]
    return number / 100 if packed & 1 else float(number)


def _format_number(number: float) -> str:
    return format(Decimal(repr(number + 0.0)), "f").removesuffix(".0")
