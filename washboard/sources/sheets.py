"""Decode one workbook (.xlsx, .xlsb or .xls, told apart by content) into cells.

``open_workbook`` gives the sheets in workbook order, each with a function that yields its
cells as ``(row, column, text, kind)`` from top to bottom.  Sheets are read as streams; only a
workbook's table of shared texts is held in memory.  Numbers have their shortest plain text,
numbers with a date format are dates, and empty formatted cells have no text and no kind.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from decimal import Decimal
from xml.etree import ElementTree

Cell = tuple[int, int, str | None, str | None]
Sheets = dict[str, Callable[[], Iterator[Cell]]]

OLE_MAGIC = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"
# Built-in number formats that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22}
# Days between the two starting points of day serials.
DAYS_TO_1904 = 1462
ERRORS = {0x00: "#NULL!", 0x07: "#DIV/0!", 0x0F: "#VALUE!", 0x17: "#REF!", 0x1D: "#NAME?", 0x24: "#NUM!", 0x2A: "#N/A"}


def is_date_format(code: str) -> bool:
    """Whether a custom number format shows a day or a year, outside quoted and bracketed parts."""
    return bool(re.search("[dy]", re.sub(r'"[^"]*"|\\.|_.|\[[^\]]*\]', "", code), re.IGNORECASE))


def number_cell(value: float, is_date: bool, from_1904: bool = False) -> tuple[str, str]:
    """Text and kind of a number; day serials before 1900 or after 9999 stay numbers."""
    serial = value + DAYS_TO_1904 * from_1904
    if is_date and 1 <= serial < 2958466:
        # Serial 60 stands for a day that 1900 never had.
        return (dt.date(1899, 12, 30) + dt.timedelta(int(serial) + (serial < 60))).isoformat(), "date"
    plain = format(Decimal(repr(value or 0.0)), "f")
    return (plain.rstrip("0").rstrip(".") if "." in plain else plain), "number"


def text_cell(text: str) -> tuple[str | None, str | None]:
    return (text, "text") if text else (None, None)


def packed_number(raw: int) -> float:
    """A number packed in 32 bits: an integer or the top of a double, perhaps in hundredths."""
    if raw & 2:
        value = float((raw - (1 << 32) if raw >> 31 else raw) >> 2)
    else:
        value = struct.unpack("<d", struct.pack("<Q", (raw & 0xFFFFFFFC) << 32))[0]
    return value / 100 if raw & 1 else value


def open_workbook(content: bytes) -> Sheets:
    if content.startswith(OLE_MAGIC):
        return open_xls(ole_stream(content, ("Workbook", "Book")))
    book = zipfile.ZipFile(io.BytesIO(content))
    return open_xlsb(book) if "xl/workbook.bin" in book.namelist() else open_xlsx(book)


def sheet_parts(book: zipfile.ZipFile, workbook: str) -> dict[str, str]:
    """Paths in the archive by relationship id."""
    folder, name = posixpath.split(workbook)
    links = ElementTree.fromstring(book.read(f"{folder}/_rels/{name}.rels"))
    return {x.get("Id"): posixpath.normpath(posixpath.join("/" + folder, x.get("Target"))).lstrip("/") for x in links}


# --------------------------------------------------------------------------
# .xlsx: zipped XML
# --------------------------------------------------------------------------

def elements(book: zipfile.ZipFile, part: str, *names: str) -> Iterator[ElementTree.Element]:
    """The named elements of a part, each dropped from memory after use."""
    if part not in book.namelist():
        return
    with book.open(part) as stream:
        parents = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            element.tag = element.tag.rpartition("}")[2]
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag in names:
                yield element
                if parents:
                    parents[-1].remove(element)


def plain_text(element: ElementTree.Element) -> str:
    """The text of a string item without its phonetic hints, with escaped characters restored."""
    runs = [element, *(r for r in element if r.tag == "r")]
    text = "".join(t.text or "" for r in runs for t in r if t.tag == "t")
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def open_xlsx(book: zipfile.ZipFile) -> Sheets:
    parts = sheet_parts(book, "xl/workbook.xml")
    names, from_1904 = {}, False
    for x in elements(book, "xl/workbook.xml", "workbookPr", "sheet"):
        if x.tag == "sheet":
            names[x.get("name")] = parts[next(v for k, v in x.items() if k.endswith("}id"))]
        else:
            from_1904 = x.get("date1904") in ("1", "true")

    def cells(part: str) -> Iterator[Cell]:
        shared = [plain_text(x) for x in elements(book, "xl/sharedStrings.xml", "si")]
        custom, dates = {}, []
        for x in elements(book, "xl/styles.xml", "numFmt", "cellXfs"):
            if x.tag == "numFmt":
                custom[int(x.get("numFmtId"))] = is_date_format(x.get("formatCode"))
            else:
                dates = [custom.get(i, i in DATE_FORMATS) for i in (int(f.get("numFmtId", 0)) for f in x)]
        row = -1
        for x in elements(book, part, "row"):
            row = int(x.get("r", row + 2)) - 1
            column = -1
            for c in x:
                column = column_number(c.get("r")) if c.get("r") else column + 1
                yield row, column, *xml_cell(c, shared, dates, from_1904)

    return {name: lambda part=part: cells(part) for name, part in names.items()}


def column_number(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def xml_cell(c: ElementTree.Element, shared: list[str], dates: list[bool], from_1904: bool) -> tuple[str | None, str | None]:
    kind, found = c.get("t", "n"), {x.tag: x for x in c}
    if kind == "inlineStr":
        return text_cell(plain_text(found["is"])) if "is" in found else (None, None)
    value = found["v"].text if "v" in found else None
    if value is None:
        return None, None
    if kind == "s":
        return text_cell(shared[int(value)])
    if kind == "n":
        style = int(c.get("s", 0))
        return number_cell(float(value), style < len(dates) and dates[style], from_1904)
    if kind == "d":
        return value[:10], "date"
    return text_cell({"1": "TRUE", "0": "FALSE"}[value] if kind == "b" else value)


# --------------------------------------------------------------------------
# .xlsb: zipped binary records
# --------------------------------------------------------------------------

def packed_length(stream: io.BufferedIOBase, most: int) -> int | None:
    """An integer in groups of seven bits; None at the end of the stream."""
    value = 0
    for place in range(most):
        byte = stream.read(1)
        if not byte:
            return None
        value |= (byte[0] & 0x7F) << 7 * place
        if byte[0] < 0x80:
            break
    return value


def zipped_records(book: zipfile.ZipFile, part: str) -> Iterator[tuple[int, bytes]]:
    if part not in book.namelist():
        return
    with book.open(part) as stream:
        while (record := packed_length(stream, 2)) is not None:
            yield record, stream.read(packed_length(stream, 4))


def wide_text(data: bytes, start: int) -> tuple[str, int]:
    """A text with its length before it, and the place after it."""
    end = start + 4 + 2 * struct.unpack_from("<I", data, start)[0]
    return data[start + 4:end].decode("utf-16-le"), end


def open_xlsb(book: zipfile.ZipFile) -> Sheets:
    parts = sheet_parts(book, "xl/workbook.bin")
    names, from_1904 = {}, False
    for record, data in zipped_records(book, "xl/workbook.bin"):
        if record == 153:
            from_1904 = bool(data[0] & 1)
        elif record == 156:
            link, end = wide_text(data, 8)
            names[wide_text(data, end)[0]] = parts[link]

    def cells(part: str) -> Iterator[Cell]:
        shared = [wide_text(data, 1)[0] for record, data in zipped_records(book, "xl/sharedStrings.bin") if record == 19]
        dates = binary_date_styles(book)
        row = 0
        for record, data in zipped_records(book, part):
            if record == 0:
                row = struct.unpack_from("<I", data)[0]
            elif 1 <= record <= 11 or record == 62:
                column, style = struct.unpack_from("<II", data)
                yield row, column, *binary_cell(record, data, shared, dates[style & 0xFFFFFF:][:1] == [True], from_1904)

    return {name: lambda part=part: cells(part) for name, part in names.items()}


def binary_date_styles(book: zipfile.ZipFile) -> list[bool]:
    """Whether each cell style shows a date."""
    custom, dates, in_cells = {}, [], False
    for record, data in zipped_records(book, "xl/styles.bin"):
        if record == 44:
            custom[struct.unpack_from("<H", data)[0]] = is_date_format(wide_text(data, 2)[0])
        elif record in (617, 618):
            in_cells = record == 617
        elif record == 47 and in_cells:
            number = struct.unpack_from("<H", data, 2)[0]
            dates.append(custom.get(number, number in DATE_FORMATS))
    return dates


def binary_cell(record: int, data: bytes, shared: list[str], is_date: bool, from_1904: bool) -> tuple[str | None, str | None]:
    if record == 2:
        return number_cell(packed_number(struct.unpack_from("<I", data, 8)[0]), is_date, from_1904)
    if record in (5, 9):
        return number_cell(struct.unpack_from("<d", data, 8)[0], is_date, from_1904)
    if record == 7:
        return text_cell(shared[struct.unpack_from("<I", data, 8)[0]])
    if record in (6, 8, 62):
        return text_cell(wide_text(data, 9 if record == 62 else 8)[0])
    if record in (4, 10):
        return ("TRUE" if data[8] else "FALSE"), "text"
    return text_cell(ERRORS.get(data[8], "#N/A")) if record in (3, 11) else (None, None)


# --------------------------------------------------------------------------
# .xls: binary records in a compound file
# --------------------------------------------------------------------------

def ole_stream(content: bytes, names: tuple[str, ...]) -> bytes:
    """The first stream of a compound file with one of the names."""
    size = 1 << struct.unpack_from("<H", content, 30)[0]
    sector = lambda n: content[(n + 1) * size:(n + 2) * size]
    numbers = lambda data: list(struct.unpack(f"<{len(data) // 4}I", data))
    directory, least, small_start, more = (struct.unpack_from("<I", content, at)[0] for at in (48, 56, 60, 68))
    tables = numbers(content[76:512])
    while more < 0xFFFFFFFA:
        *found, more = numbers(sector(more))
        tables += found
    following = [n for t in tables if t < 0xFFFFFFFA for n in numbers(sector(t))]

    def chain(start: int, after: list[int], piece: Callable[[int], bytes]) -> bytes:
        pieces = []
        while start < 0xFFFFFFFA:
            if len(pieces) > len(after):
                raise ValueError("a chain of sectors runs in a circle")
            pieces.append(piece(start))
            start = after[start]
        return b"".join(pieces)

    listed = chain(directory, following, sector)
    entries = {}
    for at in range(0, len(listed), 128):
        length, = struct.unpack_from("<H", listed, at + 64)
        entries[listed[at:at + max(length - 2, 0)].decode("utf-16-le")] = struct.unpack_from("<II", listed, at + 116)
    start, length = next(entries[n] for n in names if n in entries)
    if length >= least:
        return chain(start, following, sector)[:length]
    small = chain(entries["Root Entry"][0], following, sector)
    return chain(start, numbers(chain(small_start, following, sector)), lambda n: small[n * 64:(n + 1) * 64])[:length]


def flat_records(stream: bytes, at: int = 0) -> Iterator[tuple[int, bytes]]:
    """The records from a place to the end of their sheet."""
    while at + 4 <= len(stream):
        record, length = struct.unpack_from("<HH", stream, at)
        yield record, stream[at + 4:at + 4 + length]
        if record == 0x0A:
            return
        at += 4 + length


def flagged_text(data: bytes, at: int, length: int) -> str:
    """A text of one or two bytes a character, as the flag before it says."""
    wide = data[at] & 1
    return data[at + 1:at + 1 + (length << wide)].decode("utf-16-le" if wide else "latin-1")


def shared_texts(blocks: list[bytes]) -> list[str]:
    """The shared texts; one that runs on in the next block has its flag repeated there."""
    if not blocks:
        return []
    block, at, texts = 0, 8, []

    def take(count: int) -> bytes:
        nonlocal block, at
        taken = b""
        while count:
            if at == len(blocks[block]):
                block, at = block + 1, 0
            part = blocks[block][at:at + count]
            taken, at, count = taken + part, at + len(part), count - len(part)
        return taken

    for _ in range(struct.unpack_from("<I", blocks[0], 4)[0]):
        left, flags = struct.unpack("<HB", take(3))
        runs = struct.unpack("<H", take(2))[0] if flags & 8 else 0
        extra = struct.unpack("<I", take(4))[0] if flags & 4 else 0
        wide, raw = flags & 1, b""
        while left:
            if at == len(blocks[block]):
                block, at = block + 1, 1
                wide = blocks[block][0] & 1
            count = min(left, (len(blocks[block]) - at) >> wide)
            part = take(count << wide)
            raw += part if wide else part.decode("latin-1").encode("utf-16-le")
            left -= count
        take(4 * runs + extra)
        texts.append(raw.decode("utf-16-le"))
    return texts


def open_xls(stream: bytes) -> Sheets:
    sheets, custom, formats, blocks, from_1904, last = {}, {}, [], [], False, 0
    for record, data in flat_records(stream):
        if record == 0x2F:
            raise ValueError("the workbook is encrypted")
        if record == 0x85:
            sheets[flagged_text(data, 7, data[6])] = struct.unpack_from("<I", data)[0]
        elif record == 0x22:
            from_1904 = data[0] == 1
        elif record == 0x41E:
            number, length = struct.unpack_from("<HH", data)
            custom[number] = is_date_format(flagged_text(data, 4, length))
        elif record == 0xE0:
            formats.append(struct.unpack_from("<H", data, 2)[0])
        elif record == 0xFC or record == 0x3C and last == 0xFC:
            blocks.append(data)
        last = last if record == 0x3C else record
    dates = [custom.get(n, n in DATE_FORMATS) for n in formats]
    return {name: lambda at=at: xls_cells(stream, at, shared_texts(blocks), dates, from_1904) for name, at in sheets.items()}


def xls_cells(stream: bytes, at: int, shared: list[str], dates: list[bool], from_1904: bool) -> Iterator[Cell]:
    number = lambda value, style: number_cell(value, dates[style:][:1] == [True], from_1904)
    waiting = None
    for record, data in flat_records(stream, at):
        if record == 0x207 and waiting:
            yield *waiting, *text_cell(flagged_text(data, 2, struct.unpack_from("<H", data)[0]))
        if record not in (0x203, 0xFD, 0x27E, 0xBD, 0x204, 0x201, 0xBE, 0x205, 0x06):
            continue
        row, column, style = struct.unpack_from("<HHH", data)
        if record == 0x203:
            yield row, column, *number(struct.unpack_from("<d", data, 6)[0], style)
        elif record == 0xFD:
            yield row, column, *text_cell(shared[struct.unpack_from("<I", data, 6)[0]])
        elif record == 0x27E:
            yield row, column, *number(packed_number(struct.unpack_from("<I", data, 6)[0]), style)
        elif record == 0xBD:
            for i, (style, raw) in enumerate(struct.iter_unpack("<HI", data[4:-2])):
                yield row, column + i, *number(packed_number(raw), style)
        elif record == 0x204:
            yield row, column, *text_cell(flagged_text(data, 8, struct.unpack_from("<H", data, 6)[0]))
        elif record == 0xBE:
            for i in range((len(data) - 6) // 2):
                yield row, column + i, None, None
        elif record == 0x205:
            yield row, column, *text_cell(ERRORS.get(data[6], "#N/A") if data[7] else ("TRUE" if data[6] else "FALSE"))
        elif record == 0x06 and data[12:14] != b"\xff\xff":
            yield row, column, *number(struct.unpack_from("<d", data, 6)[0], style)
        elif record == 0x06 and data[6] == 0:
            waiting = row, column
        elif record == 0x06 and data[6] in (1, 2):
            yield row, column, *text_cell(ERRORS.get(data[8], "#N/A") if data[6] == 2 else ("TRUE" if data[8] else "FALSE"))
        else:
            yield row, column, None, None
