"""Parse cell values from a single XLSX file. All further processing is done in Spark.

This module is shipped to executors with the tasks, so it must not import from the package.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# IDs of the built-in date number formats defined in ECMA-376.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, 50, 51, 54, 57, 58}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_LARGE_PART_BYTES = 4 * 2**20
# Exceptions raised when reading a corrupt archive or malformed part from memory.
_DAMAGE = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


def read_cells(
    content: bytes, pack: Callable[[Iterator[tuple]], list] = list
) -> tuple[list, str | None]:
    """Return (non-empty cells, None), or ([], error message) if the file is unreadable.

    Each cell is (sheet_no, sheet, row_no, col_no, cell_type, cell_value), with zero-based indexes. Cells
    are buffered until the whole file parses successfully; ``pack`` can compact them as they are read.
    """
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return pack(_Workbook(archive).cells()), None
    except _DAMAGE as error:
        return [], f"not a readable workbook: {error}"


class _Workbook:
    def __init__(self, archive: ZipFile):
        self.archive = archive
        workbook_part = dict(self._related("").values())["officeDocument"]
        self.book = self._xml(workbook_part)
        self.parts = self._related(workbook_part)
        self.space = self.book.tag.removesuffix("workbook")
        parts_by_type = dict(self.parts.values())
        shared_strings = (
            self._xml(parts_by_type["sharedStrings"])
            if "sharedStrings" in parts_by_type
            else ()
        )
        self.strings = [self._text(item) for item in shared_strings]
        self.date_styles = (
            _find_date_styles(self._xml(parts_by_type["styles"]))
            if "styles" in parts_by_type
            else ()
        )
        settings = self.book.find("{*}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

    def cells(self) -> Iterator[tuple]:
        for sheet_no, sheet in enumerate(self.book.iterfind("{*}sheets/{*}sheet")):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            for cell in self._sheet_cells(self.parts[attributes["id"]][1]):
                yield sheet_no, attributes["name"], *cell

    def _sheet_cells(self, part: str) -> Iterator[tuple]:
        get_column_index = cache(_parse_column_index)
        row_no = -1
        for row in self._rows(part):
            row_no = int(row.get("r", row_no + 2)) - 1
            if not 0 <= row_no < 2**31:
                raise ValueError(f"there is no row {row_no + 1}")
            col_no = -1
            for cell in row.findall(f"{self.space}c"):
                letters = cell.get("r", "").rstrip("0123456789")
                col_no = get_column_index(letters) if letters else col_no + 1
                cell_type, value = self._value(cell)
                if value:
                    yield row_no, col_no, cell_type, value

    def _rows(self, part: str) -> Iterator[Element]:
        """Yield a sheet's rows. A full parse is faster, but large sheets are streamed to save memory."""
        tag = f"{self.space}row"
        if self.archive.getinfo(part).file_size <= _LARGE_PART_BYTES:
            yield from self._xml(part).iter(tag)
            return
        with self.archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _value(self, cell: Element) -> tuple[str, str | None]:
        type_code = cell.get("t", "n")
        if type_code == "inlineStr":
            return "text", "".join(map(self._text, cell.findall(f"{self.space}is")))
        raw_value = cell.findtext(f"{self.space}v")
        if not raw_value or type_code == "e":
            return "text", None
        if type_code == "s":
            return "text", self.strings[int(raw_value)]
        if type_code == "str":
            return "text", _unescape_text(raw_value)
        if type_code == "d":
            return "date", date.fromisoformat(raw_value.partition("T")[0]).isoformat()
        if type_code == "b":
            return "number", "1" if raw_value.strip() in ("1", "true") else "0"
        serial = float(raw_value)
        if cell.get("s", "0") in self.date_styles and (
            parsed_date := self._day(serial)
        ):
            return "date", parsed_date.isoformat()
        return "number", raw_value.strip() if math.isfinite(serial) else None

    def _day(self, serial: float) -> date | None:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            date(1904, 1, 1)
            if self.from_1904
            else date(1899, 12, 31 if serial < 60 else 30)
        )
        in_range = 0 <= serial < (date.max - epoch).days + 1
        return epoch + timedelta(int(serial)) if in_range else None

    def _text(self, item: Element) -> str:
        """Concatenate a string item's text and rich text runs, excluding phonetic hints."""
        elements = (item, *item.findall(f"{self.space}r"))
        return _unescape_text(
            "".join(element.findtext(f"{self.space}t", "") for element in elements)
        )

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``part`` to its type and target path."""
        folder, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._xml(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self.archive.read(part))


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        letters = set(
            _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
        )
        has_month = "m" in letters and letters.isdisjoint("hs:")
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            has_month or not letters.isdisjoint("dy")
        )
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_index(letters: str) -> int:
    if len(letters) > 3 or not letters.isalpha():
        raise ValueError(f"there is no column {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + int(letter, 36) - 9
    return number - 1


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
