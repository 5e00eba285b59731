"""Rows of a workbook's first sheet, parsed one at a time.

An .xlsx file is a zip archive of XML parts.  The sheet is read as a stream and every row is
dropped once it was handed on, so memory holds the archive, its shared texts and one row,
however long the sheet is.  Cells come as text the way a spreadsheet shows it: whole numbers
without ``.0``, and numbers with a date format as ``2023-01-31 00:00:00``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ROW, _CELL, _VALUE, _TEXT = (_MAIN[1:] + tag for tag in ("row", "c", "v", "t"))
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Numbers of the built-in formats that show a date.
DATE_FORMATS = (14, 15, 16, 17, 22)
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
_LETTERS = re.compile("[A-Z]+")


def column_number(reference: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for letter in _LETTERS.match(reference)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _unescaped(text: str) -> str:
    """``_x000D_`` and the like stand for characters that XML can't hold."""
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _text(element: ElementTree.Element) -> str:
    """All text of a shared string."""
    return _unescaped("".join(t.text or "" for t in element.iter(f"{_MAIN}t")))


def _number(value: str) -> str:
    if value.lstrip("-").isdigit():
        return value
    try:
        x = float(value)
    except ValueError:
        return value
    return str(int(x)) if x.is_integer() and abs(x) < 1e15 else repr(x)


def _date(value: str, from_1904: bool) -> str:
    """A day number as a date; the 1900 calendar counts a 29 February that never was."""
    try:
        days = float(value)
        first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if days >= 60 else 31)
        return f"{first + dt.timedelta(seconds=round(days * 86400)):%Y-%m-%d %H:%M:%S}"
    except (ValueError, OverflowError):
        return _number(value)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """The cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    dated = set(DATE_FORMATS)
    for f in root.iter(f"{_MAIN}numFmt"):
        if re.search("[yd]", _QUOTED.sub("", f.get("formatCode")), re.IGNORECASE):
            dated.add(int(f.get("numFmtId")))
    return {k for k, xf in enumerate(root.findall(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(xf.get("numFmtId", 0)) in dated}


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    """The first sheet's part, and whether the workbook counts days from 1904."""
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    properties, sheet = book.find(f"{_MAIN}workbookPr"), book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    from_1904 = properties is not None and properties.get("date1904") in ("1", "true")
    for link in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(_LINK):
            target = link.get("Target").lstrip("/")
            return (target if target.startswith("xl/") else f"xl/{target}"), from_1904
    raise ValueError("workbook has no first sheet")


def _shared_texts(z: zipfile.ZipFile) -> list[str]:
    texts: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        with z.open("xl/sharedStrings.xml") as part:
            root = None
            for event, element in ElementTree.iterparse(part, ("start", "end")):
                root = element if root is None else root
                if event == "end" and element.tag == f"{_MAIN}si":
                    texts.append(_text(element))
                    root.clear()
    return texts


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """Every row of the first sheet in order, rows without cells included, as texts by column (None: empty)."""
    # Closing the file frees its bytes, though objects that refer to it and to each other may linger.
    with io.BytesIO(content) as file, zipfile.ZipFile(file) as z:
        path, from_1904 = _first_sheet(z)
        shared, dated = _shared_texts(z), _date_styles(z)
        parser = expat.ParserCreate(namespace_separator="}")  # no tree: a sheet has several elements a cell
        parser.buffer_text = True
        rows: list[list[str | None]] = []  # read, but not yet handed on
        columns: dict[str, int] = {}
        done, cells, cell, texts, values = 0, [], {}, [], []

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal done, cells, cell, texts, values
            if tag == _TEXT:
                parser.CharacterDataHandler = texts.append
            elif tag == _VALUE:
                parser.CharacterDataHandler = values.append
            elif tag == _CELL:
                cell, texts, values = attributes, [], []
            elif tag == _ROW:
                number = int(attributes.get("r", done + 1))
                rows.extend([] for _ in range(done + 1, number))  # a file may leave out empty rows
                done, cells = number, []

        def end(tag: str) -> None:
            if tag == _TEXT or tag == _VALUE:
                parser.CharacterDataHandler = None
            elif tag == _CELL:
                if "r" in cell:
                    letters = cell["r"].rstrip("0123456789")
                    if letters not in columns:
                        columns[letters] = column_number(letters)
                    at = columns[letters]
                    if at > len(cells):
                        cells.extend([None] * (at - len(cells)))
                cells.append(value())
            elif tag == _ROW:
                rows.append(cells)

        def value() -> str | None:
            kind = cell.get("t", "n")
            if kind == "inlineStr":
                return _unescaped("".join(texts)) or None
            v = "".join(values)
            if not v:
                return None
            if kind == "s":
                return shared[int(v)] or None
            if kind != "n":
                return v
            return _date(v, from_1904) if int(cell.get("s", 0)) in dated else _number(v)

        parser.StartElementHandler, parser.EndElementHandler = start, end
        with z.open(path) as part:
            while data := part.read(1 << 16):
                parser.Parse(data)
                yield from rows
                rows.clear()
            parser.Parse(b"", True)
            yield from rows
        # The parser and its handlers refer to each other, and would keep the shared texts.
        parser.StartElementHandler = parser.EndElementHandler = parser.CharacterDataHandler = None
