"""Workbooks are read cell by cell; damaged ones fail alone."""

from __future__ import annotations

import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pytest

from washboard.sources import workbooks
from washboard.sources.csv_files import read_csv_grid
from washboard.sources.sheets import is_date_format, number_cell, packed_number, shared_texts
from washboard.sources.workbooks import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKED = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
# A made-up sheet with kinds of cells that spreadsheet programs write.
SHEET = """<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="inlineStr"><is><t>in place</t></is></c><c r="AA2" t="b"><v>1</v></c></row>
<row><c s="1"><v>45809.5</v></c><c><f>A1*2</f><v>1.50</v></c><c t="str"><f>B1</f><v>made</v></c><c t="e"><v>#N/A</v></c><c s="1"/></row>"""


def write_book(folder, file_id, sheet):
    (folder / f"file_id={file_id}").mkdir()
    with zipfile.ZipFile(folder / f"file_id={file_id}" / "same name.xlsx", "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} {LINKED}><sheets><sheet name="Notes" r:id="b"/><sheet name=" Master " r:id="a"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="/xl/one.xml"/><Relationship Id="b" Target="two.xml"/></Relationships>')
        book.writestr("xl/one.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        book.writestr("xl/two.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><r><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si></sst>")
        book.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="dd/mm/yy"/></numFmts>'
                                       '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>')


def test_master_sheet_is_read_and_damaged_files_have_no_rows(spark, tmp_path):
    write_book(tmp_path, 1, SHEET)
    write_book(tmp_path, 2, SHEET + "<row><c t='s'><v>99</v></c></row>")
    (tmp_path / "file_id=3").mkdir()
    (tmp_path / "file_id=3" / "cut off.xls").write_bytes(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1 and no more")
    names, grid = read_workbooks(spark, str(tmp_path))
    assert {r.file_id: r.sheet_names for r in names.collect()} == {1: ["Notes", " Master "], 2: ["Notes", " Master "], 3: None}
    rows = {r.row_idx: [tuple(c) for c in r.cells] for r in grid.collect() if (r.file_id, r.sheet) == (1, " Master ")}
    assert grid.count() == 2 and set(rows) == {1, 2}
    empty = (None, None)
    assert rows[1] == [("rich text", "text"), empty, ("in place", "text"), *[empty] * 23, ("TRUE", "text")]
    assert rows[2] == [("2025-06-01", "date"), ("1.5", "number"), ("made", "text"), ("#N/A", "text"), empty]


def test_workbooks_are_decoded_one_at_a_time(spark, tmp_path, monkeypatch):
    grid = workbooks.GRID

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"row_idx": batch.num_rows}], grid)

    for i in range(12):
        write_book(tmp_path, i, SHEET)
    monkeypatch.setattr(workbooks, "decode_sheets", sizes)
    assert [r.row_idx for r in read_workbooks(spark, str(tmp_path))[1].collect()] == [1] * 12


def test_a_folder_without_files_has_no_rows(spark, tmp_path):
    names, grid = read_workbooks(spark, str(tmp_path))
    assert names.count() == grid.count() == read_csv_grid(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("value,is_date,from_1904,expected", [
    (24990.50, False, False, ("24990.5", "number")), (7.0, False, False, ("7", "number")), (-0.0, False, False, ("0", "number")),
    (1e21, False, False, ("1" + "0" * 21, "number")), (100.0, False, False, ("100", "number")), (1e-7, False, False, ("0.0000001", "number")),
    (1, True, False, ("1900-01-01", "date")), (61, True, False, ("1900-03-01", "date")), (0, True, True, ("1904-01-01", "date")),
    (-3, True, False, ("-3", "number"))])
def test_numbers_have_their_shortest_text(value, is_date, from_1904, expected):
    assert number_cell(float(value), is_date, from_1904) == expected


def test_packed_numbers_and_formats():
    assert [packed_number(n) for n in (7 << 2 | 2, 150 << 2 | 3, (-5 << 2 | 2) & 0xFFFFFFFF)] == [7, 1.5, -5]
    assert packed_number(struct.unpack("<Q", struct.pack("<d", 2.5))[0] >> 32) == 2.5
    assert [is_date_format(f) for f in ("d-mmm-yy", "[Red]0.00", '0 "days"', "mmm yyyy", "0.0\\d")] == [True, False, False, True, False]


def test_a_shared_text_may_change_its_width_in_the_next_block():
    first = struct.pack("<IIHB", 2, 2, 5, 0) + b"ab"
    second = b"\1" + "日本語".encode("utf-16-le") + struct.pack("<HBH", 1, 8, 1) + b"x" + bytes(4)
    assert shared_texts([first, second]) == ["ab日本語", "x"]
