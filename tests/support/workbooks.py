"""Helpers for building small XLSX and XLS workbooks."""

import io
import struct
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

from sitelink.schemas import Source
from sitelink.sources.spreadsheets import xls

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Styles 1 and 2 are date formats. Style 3 is not: its date-like letters are in a quoted literal or a color code.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
  <numFmts>
    <numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/><numFmt numFmtId="165" formatCode='[Red]0.0" days"'/>
  </numFmts>
  <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
  <cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def build_xlsx(
    sheet_xml: str, shared_strings_xml: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet is not sheet1.xml, as happens when sheets are reordered."""
    sheets = '<sheet name="Export" r:id="r1"/><sheet name="Notes" r:id="r0"/>'
    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_xml}</sheetData></worksheet>",
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def xlsx(rows: list[list[str | None]]) -> bytes:
    def build_cell_xml(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return build_xlsx(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)
    )


def export(source: Source, records: list[dict]) -> bytes:
    """Serialize records to an XLSX workbook in the source system's export layout."""
    header_rows = [list(source.columns)]
    if source.header_marker:
        headers = [f" {name.replace('_', ' ').title()} " for name in source.columns]
        header_rows = [["Register"], [f"Total Records: {len(records)}"], [], headers]
    return xlsx(
        [
            *header_rows,
            *([record.get(name) for name in source.columns] for record in records),
            [None],
        ]
    )


def write_exports(
    exports_dir: Path, export_date: date, records_by_source: dict[Source, list[dict]]
) -> None:
    for source, rows in records_by_source.items():
        path = exports_dir / export_date.isoformat() / source.name / "export.xlsx"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(export(source, rows))


def record(record_type: int, struct_format: str = "", *values) -> bytes:
    payload = struct.pack(f"<{struct_format}", *values)
    return struct.pack("<HH", record_type, len(payload)) + payload


def build_small_xls(global_records: list[bytes], sheet_records: list[bytes]) -> bytes:
    """Build an XLS file whose workbook stream (at most 512 bytes) is stored in 64-byte OLE2 mini sectors."""
    bof = record(xls.BOF, "H14x", xls.BIFF8)
    eof = record(xls.EOF)
    workbook_globals = bof + b"".join(global_records)
    stream = (
        workbook_globals
        + record(xls.BOUND_SHEET, "I4x", len(workbook_globals) + 16)
        + eof
        + bof
        + b"".join(sheet_records)
        + eof
    )
    assert len(stream) <= 512
    free_sector = 0xFFFFFFFF
    end_of_chain = 0xFFFFFFFE
    fat_sector = 0xFFFFFFFD

    def pack_directory_entry(name: str, start_sector: int, size: int) -> bytes:
        return struct.pack("<64s52xIQ", name.encode("utf-16-le"), start_sector, size)

    sectors = [
        xls.SIGNATURE
        + struct.pack("<22xH12x9I", 9, 1, 1, 0, 4096, 2, 1, end_of_chain, 0, 0)
        + struct.pack("<I", free_sector) * 108,
        struct.pack("<4I", fat_sector, end_of_chain, end_of_chain, end_of_chain),
        pack_directory_entry("Root Entry", 3, 512)
        + pack_directory_entry("Workbook", 0, len(stream)),
        struct.pack("<8I", *range(1, 8), end_of_chain),
        stream,
    ]
    return b"".join(sector.ljust(512, b"\0") for sector in sectors)
