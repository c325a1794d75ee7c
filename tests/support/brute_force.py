"""Unoptimized pure-Python reference implementations."""

import io
import itertools
import re
import unicodedata
import zipfile
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from xml.dom import minidom

from sitelink.schemas import Source


@cache
def trigrams(text: str) -> frozenset[str]:
    def is_word_character(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "Nd"))

    words = [
        f"  {''.join(chars)} "
        for is_word, chars in itertools.groupby(text.lower(), is_word_character)
        if is_word
    ]
    return frozenset(
        word[start : start + 3] for word in words for start in range(len(word) - 2)
    )


def similarity(left: str | None, right: str | None) -> Fraction | None:
    if left is None or right is None:
        return None
    return Fraction(
        len(trigrams(left) & trigrams(right)),
        len(trigrams(left) | trigrams(right)) or 1,
    )


def parse_sample_sheet(content: bytes) -> dict[tuple[int, int], str] | None:
    """Return a sample workbook's cells, or None if it is truncated. Assumes fixed part names and styles."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(element, tag: str) -> str:
        return "".join(
            child.data
            for node in element.getElementsByTagName(tag)
            for child in node.childNodes
        )

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    for cell in find_elements("xl/worksheets/sheet1.xml", "c"):
        cell_type = cell.getAttribute("t")
        value = extract_text(cell, "v") or extract_text(cell, "t")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif cell_type == "b":
            value = str(value == "1")
        elif cell.getAttribute("s") in ("1", "2", "3"):
            value = f"{datetime(1899, 12, 30) + timedelta(days=float(value), seconds=0.5):%Y-%m-%d %H:%M:%S}"
        column_letter, row_no = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        if value:
            cells[int(row_no), ord(column_letter) - ord("A") + 1] = value
    return cells


def validate_sheet(cells: dict | None, source: Source) -> tuple[tuple, list[tuple]]:
    """Return (status, header row, missing columns, unknown columns) and the records, prefixed with row numbers."""
    if cells is None:
        return ("unreadable", None, None, None), []
    if source.header_marker:
        header_rows = [
            row
            for row in range(1, 16)
            if cells.get((row, 1), "").strip() == source.header_marker
        ]
    else:
        header_rows = [row for row, _ in cells if row == 1]
    if not header_rows:
        return ("no_header", None, None, None), []
    headers = {
        column: text for (row, column), text in cells.items() if row == header_rows[0]
    }
    if source.header_marker:
        headers = {
            column: text.strip().lower().replace(" ", "_")
            for column, text in headers.items()
        }
    column_by_name = {name: column for column, name in headers.items()}
    missing = sorted(set(source.columns) - set(column_by_name))
    unknown = sorted(set(column_by_name) - set(source.columns))
    status = (
        "unknown_column"
        if unknown
        else "repeated_column" if len(column_by_name) < len(headers) else "ok"
    )
    records = [
        (row, *(cells.get((row, column_by_name.get(name))) for name in source.columns))
        for row in range(header_rows[0] + 1, max(cells)[0] + 1)
    ]
    valid_records = [
        record
        for record in records
        if status == "ok" and (not source.header_marker or any(record[1:]))
    ]
    return (status, header_rows[0], ",".join(missing), ",".join(unknown)), valid_records
