"""Read cells from the first sheet of an .xlsx workbook (ECMA-376)."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from sitelink.sources.spreadsheets.cells import is_date_format, format_numeric_cell


def read_cells(content: bytes) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row_no, column_no, text)`` for each non-empty cell. Rows and columns are 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if any(
            part.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
            for part in archive.infolist()
        ):
            raise ValueError(
                "a part is compressed in a way that the format does not allow"
            )
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)
        first_sheet = {
            _local(name): value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        is_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )
        strings = [
            _parse_rich_text(item)
            for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
        ]
        date_styles = (
            _parse_date_styles(archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        )

        row_no = 0
        for row in _iter_elements(archive, parts[first_sheet["id"]], "row"):
            row_no, column_no = int(row.get("r", row_no + 1)), 0
            for cell in row:
                column_no = (
                    _parse_column_number(cell.get("r"))
                    if "r" in cell.attrib
                    else column_no + 1
                )
                if text := _parse_cell_text(cell, strings, date_styles, is_1904_epoch):
                    yield row_no, column_no, text


def _parse_cell_text(
    cell: Element, strings: list[str], date_styles: set[int], is_1904_epoch: bool
) -> str | None:
    children = {_local(child.tag): child for child in cell}
    if "is" in children:
        return _parse_rich_text(children["is"])
    value = children["v"].text if "v" in children else None
    if not value:
        return None
    match cell.get("t", "n"):
        case "s":
            return strings[int(value)]
        case "b":
            return str(value.strip() in ("1", "true"))
        case "n":
            number = int(value) if value.isdecimal() else float(value)
            return format_numeric_cell(
                number, int(cell.get("s", 0)) in date_styles, is_1904_epoch
            )
        case "d":
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None) + timedelta(
                seconds=0.5
            )
            return timestamp.isoformat(" ", "seconds")
        case _:
            return _unescape(value)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Yield elements matching ``tag``, clearing each after use to free memory. Yield nothing if ``part`` is None."""
    if part is not None:
        with archive.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if _local(element.tag) == tag:
                    yield element
                    element.clear()


def _parse_date_styles(xml: bytes) -> set[int]:
    styles = ElementTree.fromstring(xml)
    custom_codes = {
        int(item.attrib["numFmtId"]): item.attrib["formatCode"]
        for item in styles.findall("{*}numFmts/*")
    }
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/*")
    ]
    return {
        style
        for style, format_id in enumerate(format_ids)
        if is_date_format(format_id, custom_codes)
    }


def _parse_rich_text(item: Element) -> str:
    """Extract the text of a plain or rich text element, excluding East Asian phonetic runs."""
    runs = (child for child in item if _local(child.tag) != "rPh")
    return _unescape(
        "".join(
            node.text or ""
            for run in runs
            for node in run.iter()
            if _local(node.tag) == "t"
        )
    )


def _unescape(text: str) -> str:
    """Decode escapes such as ``_x000D_``, which encode characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda escape: chr(int(escape[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _local(name: str) -> str:
    return name.rpartition("}")[2]
