import struct

import pytest

from sitelink.operators import sheets
from sitelink.operators.lineage import enforce_raw_schema
from sitelink.schemas import AUDITS, DOCUMENTS
from sitelink.sources.folders import read_workbook_files
from sitelink.sources.spreadsheets import xls, xlsx
from sitelink.sources.spreadsheets.workbooks import (
    decode_workbooks,
    explode_cells,
    unreadable_files,
)
from sitelink.sources.tables import SCHEMAS, create_local_df
from tests.support import workbooks
from tests.support.frames import assert_rows
from tests.support.workbooks import record, build_small_xls, build_xlsx

SHARED_STRINGS_XML = "<si><t> 01234 </t></si><si><r><t>N</t></r><r><rPr><b/></rPr><t>A</t></r><rPh><t>reading</t></rPh></si>"


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " 01234 "),
        ('<c t="s"><v>1</v></c>', "NA"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ('<c s="1"/>', None),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><v>31606.0</v></c>", "31606"),
        ("<c><v>1.5E+20</v></c>", "150000000000000000000"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>-1.5E-7</v></c>", "-0.00000015"),
        ('<c s="1"><v>45296.999999</v></c>', "2024-01-06 00:00:00"),
        ('<c s="2"><v>45296.5</v></c>', "2024-01-05 12:00:00"),
        ('<c s="2"><v>1</v></c>', "1900-01-01 00:00:00"),
        ('<c s="2"><v>99999999</v></c>', "99999999"),
        ('<c s="3"><v>2.5</v></c>', "2.5"),
        ('<c t="d"><v>2024-01-05T10:00:00.6</v></c>', "2024-01-05 10:00:01"),
        ("<c><f>1+1</f><v>2</v></c>", "2"),
        ('<c t="str"><f>A1</f><v>result</v></c>', "result"),
    ],
)
def test_xlsx_cells_are_read_as_text(cell, text):
    assert list(
        xlsx.read_cells(build_xlsx(f"<row>{cell}</row>", SHARED_STRINGS_XML))
    ) == ([(1, 1, text)] if text else [])


def test_xlsx_reader_respects_cell_positions_and_date_system():
    sheet = '<row r="3"><c r="AB3" s="1"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    content = build_xlsx(sheet, properties='<workbookPr date1904="1"/>')
    assert list(xlsx.read_cells(content)) == [
        (3, 28, "1904-01-02 00:00:00"),
        (3, 29, "2"),
        (4, 1, "3"),
    ]


def build_sample_xls() -> bytes:
    styles = [
        record(xls.FORMAT, "HHB4s", 164, 4, 0, b"yyyy"),
        record(xls.XF, "2xH", 0),
        record(xls.XF, "2xH", 164),
    ]
    # The first string has one formatting run and switches to two-byte characters at the CONTINUE record boundary.
    strings = [
        record(xls.SST, "IIHBH2s", 2, 2, 4, 8, 1, b"M\xfc"),
        record(xls.CONTINUE, "B4s4xHB2s", 1, "𠮷".encode("utf-16-le"), 2, 0, b"NA"),
    ]
    cells = [
        record(xls.LABEL_SST, "HHHI", 0, 0, 0, 0),
        record(xls.LABEL_SST, "HHHI", 0, 2, 0, 1),
        record(xls.LABEL, "HHHHB2s", 0, 3, 0, 2, 0, b"01"),
        record(xls.NUMBER, "HHHd", 2, 0, 1, 45296.5),
        record(xls.RK, "HHHi", 2, 1, 0, -7 << 2 | 2),
        record(
            xls.MUL_RK,
            "HHHiH4sH",
            2,
            2,
            0,
            125 << 2 | 3,
            0,
            struct.pack("<d", 1.5)[4:],
            3,
        ),
        record(xls.BOOL_ERR, "HHHBB", 3, 0, 0, 1, 0),
        record(xls.BOOL_ERR, "HHHBB", 3, 1, 0, 0x2A, 1),
        record(xls.FORMULA, "HHHd", 4, 0, 0, 2.0),
        record(xls.FORMULA, "HHH6xH", 4, 1, 0, 0xFFFF),
        record(xls.STRING, "HB3s", 3, 0, b"sum"),
    ]
    return build_small_xls(styles + strings, cells)


def test_xls_cells_are_read_as_text():
    assert list(xls.read_cells(build_sample_xls())) == [
        (1, 1, "Mü𠮷"),
        (1, 3, "NA"),
        (1, 4, "01"),
        (3, 1, "2024-01-05 12:00:00"),
        (3, 2, "-7"),
        (3, 3, "1.25"),
        (3, 4, "1.5"),
        (4, 1, "True"),
        (4, 2, "#N/A"),
        (5, 1, "2"),
        (5, 2, "sum"),
    ]


def test_valid_workbooks_are_decoded_and_corrupt_files_are_reported(spark, tmp_path):
    valid_xlsx = workbooks.xlsx([["a", None, "b"], [], ["c"]])
    # These synthetic files are intentionally corrupt.
    corrupt_files = {
        "cut.xlsx": valid_xlsx[:-40],
        "cut.xls": build_sample_xls()[:-500],
        "late fault.xlsx": build_xlsx(
            '<row><c><v>1</v></c></row><row><c t="s"><v>7</v></c></row>'
        ),
        "locked.xls": build_small_xls([record(xls.FILE_PASS)], []),
        "other compression.xlsx": valid_xlsx.replace(
            b"\x14\0\0\0\x08\0", b"\x14\0\0\0\x0c\0"
        ),
        "text.xlsx": b"not a workbook",
    }
    valid_xls = build_small_xls([], [record(xls.LABEL, "HHHHB1s", 1, 1, 0, 1, 0, b"z")])
    other_files = {
        "sound.xlsx": valid_xlsx,
        "old.xls": valid_xls,
        "blank.xlsx": workbooks.xlsx([]),
        "notes.txt": b"x",
    }
    for name, content in (corrupt_files | other_files).items():
        (tmp_path / name).write_bytes(content)

    rows_df = decode_workbooks(read_workbook_files(spark, str(tmp_path)))
    assert_rows(unreadable_files(rows_df).select("file_name"), zip(corrupt_files))
    assert_rows(
        explode_cells(rows_df),
        [
            ("sound.xlsx", 1, 1, "a"),
            ("sound.xlsx", 1, 3, "b"),
            ("sound.xlsx", 3, 1, "c"),
            ("old.xls", 2, 2, "z"),
        ],
    )


def sheet_rows(spark, files: dict[str, list[list]]):
    rows = [
        (name, row_no, cells)
        for name, sheet in files.items()
        for row_no, cells in enumerate(sheet, 1)
    ]
    return create_local_df(spark, rows[::-1], SCHEMAS["export_sheet_rows"])


HEADER = ["\tCertificate Number ", None, "CITY"]
REGISTER_SHEETS = {
    "row 15": [
        ["Total Records: 3, today"],
        *[[]] * 13,
        HEADER,
        ["C1", "x", " "],
        [None, "x"],
        HEADER,
        [None],
    ],
    "row 16": [*[["title"]] * 15, HEADER, ["C2"]],
    "long total": [
        ["Total Records: 1234567890123456789"],
        HEADER,
        ["Total Records: 1"],
    ],
    "unknown": [[*HEADER, "Remarks", "city"], ["C3"]],
    "repeated": [[*HEADER, "city"], ["C4"]],
}


def test_headers_are_detected_in_first_fifteen_rows(spark):
    assert_rows(
        sheets.detect_header(sheet_rows(spark, REGISTER_SHEETS), DOCUMENTS),
        [
            ("row 15", 15, 3, 3, True),
            ("row 16", None, None, None, None),
            ("long total", 2, 1, None, None),
            ("unknown", 1, 1, None, None),
            ("repeated", 1, 1, None, None),
        ],
    )


def test_only_files_with_valid_headers_produce_records(spark):
    rows_df = sheet_rows(spark, REGISTER_SHEETS)
    layouts_df = sheets.detect_sheet_layouts(rows_df, DOCUMENTS)
    assert_rows(
        sheets.get_rejected_files(layouts_df).select(
            "file_name", "verdict", "unknown_columns"
        ),
        [
            ("row 16", "no_header", None),
            ("unknown", "unknown_column", "remarks"),
            ("repeated", "repeated_column", ""),
        ],
    )
    assert_rows(
        sheets.conform_columns(rows_df, layouts_df, DOCUMENTS).select(
            "row_no", "certificate_number", "city", "country"
        ),
        [
            (16, "C1", " ", None),
            (18, HEADER[0], "CITY", None),
            (3, "Total Records: 1", None, None),
        ],
    )


def test_blank_rows_between_audits_are_preserved(spark):
    rows_df = sheet_rows(
        spark,
        {
            "audits": [
                ["sitecity", "auditid"],
                ["Ulm", "A1"],
                [],
                [None, None, "stray"],
                [],
            ]
        },
    )
    records_df = sheets.conform_columns(
        rows_df, sheets.detect_sheet_layouts(rows_df, AUDITS), AUDITS
    )
    assert_rows(
        records_df.select("row_no", "auditid", "sitecity"),
        [(2, "A1", "Ulm"), (3, None, None), (4, None, None)],
    )


def test_enforce_raw_schema_adds_missing_and_rejects_unknown_columns(spark):
    conformed_df = enforce_raw_schema(spark.range(1).toDF("auditid"), AUDITS)
    assert conformed_df.schema.simpleString() == AUDITS.raw_schema.simpleString()
    with pytest.raises(ValueError, match="raw_audits has no column remarks"):
        enforce_raw_schema(spark.range(1).toDF("remarks"), AUDITS)
