"""Read cells from the first sheet of a binary .xls workbook, the format of the regulator's register exports.

Only the structures needed for cell values are parsed, following Microsoft's open specifications
for the container (MS-CFB) and the Excel 97-2003 records inside it (MS-XLS).
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Sequence

from sitelink.sources.spreadsheets.cells import is_date_format, format_numeric_cell

SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")
LAST_SECTOR_NUMBER = 0xFFFFFFFA
BIFF8 = 0x0600

# Record type IDs defined by MS-XLS.
FORMULA = 0x0006
EOF = 0x000A
DATE_1904 = 0x0022
FILE_PASS = 0x002F
CONTINUE = 0x003C
BOUND_SHEET = 0x0085
MUL_RK = 0x00BD
XF = 0x00E0
SST = 0x00FC
LABEL_SST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOL_ERR = 0x0205
STRING = 0x0207
RK = 0x027E
FORMAT = 0x041E
BOF = 0x0809

# Cell error codes mapped to their display text.
ERRORS = {
    0x00: "#NULL!",
    0x07: "#DIV/0!",
    0x0F: "#VALUE!",
    0x17: "#REF!",
    0x1D: "#NAME?",
    0x24: "#NUM!",
    0x2A: "#N/A",
}


def read_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row_no, column_no, text)`` for each non-empty cell. Rows and columns are 1-based."""
    stream = _read_workbook_stream(content)
    strings, format_ids, custom_formats, sheets, is_1904_epoch = [], [], {}, [], False
    for record_type, record in _iter_records(stream, 0):
        if record_type == FILE_PASS or (
            record_type == BOF and record.take("H") != (BIFF8,)
        ):
            raise ValueError("the workbook is encrypted or older than Excel 97")
        if record_type == SST:
            strings = [record.text() for _ in range(record.take("4xI")[0])]
        elif record_type == XF:
            format_ids += record.take("2xH")
        elif record_type == FORMAT:
            (format_id,) = record.take("H")
            custom_formats[format_id] = record.text()
        elif record_type == BOUND_SHEET:
            sheets.append(record.take("IxB"))
        elif record_type == DATE_1904:
            is_1904_epoch = record.take("H") == (1,)

    is_date = [is_date_format(format_id, custom_formats) for format_id in format_ids]
    worksheet_offsets = [start for start, sheet_type in sheets if sheet_type == 0]
    for row, column, style, value in _iter_cell_values(
        stream, worksheet_offsets[0], strings
    ):
        if text := (
            value
            if isinstance(value, str)
            else format_numeric_cell(value, is_date[style], is_1904_epoch)
        ):
            yield row + 1, column + 1, text


def _iter_cell_values(
    stream: bytes, start: int, strings: list[str]
) -> Iterator[tuple[int, int, int, str | float]]:
    """Yield ``(row, column, style, value)`` for each cell in a sheet's records."""
    formula_cell = ()
    for record_type, record in _iter_records(stream, start):
        if record_type == STRING:
            yield *formula_cell, record.text()
        elif record_type in (RK, MUL_RK):
            row, first_column = record.take("HH")
            for offset in range((record.length - 4) // 6):
                style, packed = record.take("Hi")
                yield row, first_column + offset, style, _decode_rk_number(packed)
        elif record_type == LABEL_SST:
            yield *record.take("HHH"), strings[record.take("I")[0]]
        elif record_type == LABEL:
            yield *record.take("HHH"), record.text()
        elif record_type == NUMBER:
            yield record.take("HHHd")
        elif record_type == BOOL_ERR:
            *cell, value, is_error = record.take("HHHBB")
            yield *cell, ERRORS[value] if is_error else str(bool(value))
        elif record_type == FORMULA:
            # The result is numeric unless it ends in 0xFFFF. A text result follows in a STRING record.
            *formula_cell, result = record.take("HHH8s")
            if result[6:] != b"\xff\xff":
                yield *formula_cell, struct.unpack("<d", result)[0]
            elif result[0] in (1, 2):
                yield *formula_cell, (
                    str(bool(result[2])) if result[0] == 1 else ERRORS[result[2]]
                )


def _decode_rk_number(packed: int) -> float:
    """Decode an RK number: 30 value bits, an integer-or-double flag and a divide-by-100 flag."""
    number = (
        packed >> 2
        if packed & 2
        else struct.unpack("<d", struct.pack("<4xi", packed & ~3))[0]
    )
    return number / 100 if packed & 1 else number


class _RecordReader:
    """Reads fields from a record and its CONTINUE records."""

    def __init__(self, chunks: list[bytes]):
        self.length = len(chunks[0])
        self._piece = io.BytesIO(chunks[0])
        self._following = chunks[:0:-1]

    def take(self, struct_format: str) -> tuple:
        size = struct.calcsize(f"<{struct_format}")
        data = self._piece.read(size)
        while len(data) < size:
            self._piece = io.BytesIO(self._following.pop())
            data += self._piece.read(size - len(data))
        return struct.unpack(f"<{struct_format}", data)

    def text(self) -> str:
        """Read a string. Each continuation declares its own character width of one or two bytes."""
        length, flags = self.take("HB")
        formatting_size = 4 * self.take("H")[0] if flags & 8 else 0
        phonetic_size = self.take("I")[0] if flags & 4 else 0
        utf16_bytes = b""
        while True:
            remaining_chars = length - len(utf16_bytes) // 2
            if flags & 1:
                utf16_bytes += self._piece.read(2 * remaining_chars)
            else:
                utf16_bytes += (
                    self._piece.read(remaining_chars)
                    .decode("latin-1")
                    .encode("utf-16-le")
                )
            if len(utf16_bytes) == 2 * length:
                break
            (flags,) = self.take("B")
        self.take(f"{formatting_size + phonetic_size}x")
        return utf16_bytes.decode("utf-16-le", "replace")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, _RecordReader]]:
    """Yield the records of the workbook globals or of one sheet, stopping at the EOF record."""
    record_type, chunks = None, []
    while record_type != EOF:
        next_type, size = struct.unpack_from("<HH", stream, offset)
        if next_type != CONTINUE:
            if chunks:
                yield record_type, _RecordReader(chunks)
            record_type, chunks = next_type, []
        chunks.append(stream[offset + 4 : offset + 4 + size])
        offset += 4 + size


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the Workbook stream from its sector chain in the container."""
    header = struct.unpack_from("<30xH16xI4xII4xI", content)
    sector_shift, directory_start, mini_stream_cutoff, mini_fat_start, difat_sector = (
        header
    )
    sectors = _split_into_chunks(content[1 << sector_shift :], 1 << sector_shift)
    difat = _unpack_uint32s(content[76:512])
    for _ in sectors:
        if difat_sector > LAST_SECTOR_NUMBER:
            break
        *difat_entries, difat_sector = _unpack_uint32s(sectors[difat_sector])
        difat += difat_entries
    fat = _unpack_uint32s(
        b"".join(sectors[number] for number in difat if number <= LAST_SECTOR_NUMBER)
    )

    entries = list(
        struct.iter_unpack(
            "<64s52xII4x", _read_sector_chain(sectors, fat, directory_start)
        )
    )
    stream_name = "Workbook\0".encode("utf-16-le")
    _, start, size = [entry for entry in entries if entry[0].startswith(stream_name)][0]
    if size < mini_stream_cutoff:
        # Small streams are stored in 64-byte sectors inside the root directory entry's mini stream.
        mini_fat = _unpack_uint32s(_read_sector_chain(sectors, fat, mini_fat_start))
        sectors, fat = (
            _split_into_chunks(_read_sector_chain(sectors, fat, entries[0][1]), 64),
            mini_fat,
        )
    stream = _read_sector_chain(sectors, fat, start)
    if len(stream) < size:
        raise ValueError("the workbook is cut short")
    return stream[:size]


def _read_sector_chain(
    sectors: Sequence[bytes], table: Sequence[int], number: int
) -> bytes:
    chunks = []
    while number <= LAST_SECTOR_NUMBER:
        if len(chunks) > len(sectors):
            raise ValueError("the workbook's sectors form a loop")
        chunks.append(sectors[number])
        number = table[number]
    return b"".join(chunks)


def _split_into_chunks(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unpack_uint32s(data: bytes) -> list[int]:
    return [number for (number,) in struct.iter_unpack("<I", data)]
