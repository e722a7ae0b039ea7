"""Stream the cell values of one .xlsx file row by row. This is the per-file parser used by `workbook_files`."""

import posixpath
import re
import sys
from collections.abc import Iterator
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# Cell values treated as null. These match the default NA values in pandas.
NULL_TEXTS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)

_SMALL_PART_BYTES = 1 << 20
_MAX_COLUMNS = 16_384
_MAX_EXPONENT = 308
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

SheetRow = tuple[int, int, str, list[str | None]]


def sheet_rows(
    file: BinaryIO, sheets: slice = slice(None), null_texts: frozenset[str] = NULL_TEXTS
) -> Iterator[SheetRow]:
    """Yield (sheet_no, row_idx, sheet, cells) for each non-empty row in the given slice of sheets."""
    with ZipFile(file) as archive:
        workbook_path = next(
            path
            for rel_type, path in _read_relationships(archive, "").values()
            if rel_type == "officeDocument"
        )
        workbook = ElementTree.fromstring(archive.read(workbook_path))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        ns = workbook.tag.removesuffix("workbook")
        relationships = _read_relationships(archive, workbook_path)
        reader = _CellReader(ns, null_texts)
        for rel_type, path in relationships.values():
            if rel_type == "sharedStrings":
                reader.shared_strings = list(
                    map(reader.text, _iter_elements(archive, path, f"{ns}si"))
                )
        for sheet_no, sheet in list(
            enumerate(workbook.iterfind(f"{ns}sheets/{ns}sheet"))
        )[sheets]:
            _, path = relationships[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            row_no = 0
            for row in _iter_elements(archive, path, f"{ns}row"):
                row_no = int(row.get("r") or row_no + 1)
                if not 0 < row_no <= sys.maxsize:
                    raise ValueError(f"there is no row {row_no}")
                if cells := reader.cells(row):
                    yield sheet_no, row_no - 1, _unescape(sheet.attrib["name"]), cells


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, tuple[str, str]]:
    """Return the (type, target path) of each of a package part's relationships, keyed by relationship ID."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in relationships
    }


def _iter_elements(archive: ZipFile, path: str, tag: str) -> Iterator[Element]:
    """Yield the elements with the given tag. Small parts are parsed in memory for speed; large ones are streamed."""
    if archive.getinfo(path).file_size <= _SMALL_PART_BYTES:
        yield from ElementTree.fromstring(archive.read(path)).iter(tag)
        return
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag == tag:
                yield element
                element.clear()


class _CellReader:
    """Converts the row elements of one workbook into lists of strings."""

    def __init__(self, ns: str, null_texts: frozenset[str]) -> None:
        self._cell, self._stored, self._inline, self._run, self._text = (
            ns + tag for tag in ("c", "v", "is", "r", "t")
        )
        self._null_texts = null_texts
        self.shared_strings: list[str] = []

    def cells(self, row: Element) -> list[str | None]:
        values, col_idx = {}, -1
        for cell in row.findall(self._cell):
            cell_ref = cell.get("r")
            col_idx = (
                _parse_column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else col_idx + 1
            )
            value = self._value(cell)
            if value is not None and value not in self._null_texts:
                values[col_idx] = value
        return list(map(values.get, range(max(values, default=-1) + 1)))

    def text(self, element: Element) -> str:
        """Concatenate plain text and rich-text runs, ignoring phonetic hints."""
        text = element.findtext(self._text, "")
        for run in element.findall(self._run):
            text += run.findtext(self._text, "")
        return _unescape(text)

    def _value(self, cell: Element) -> str | None:
        """Return a cell's value as a string. Formula cells return their cached result."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline = cell.find(self._inline)
            return None if inline is None else self.text(inline)
        raw_value = cell.findtext(self._stored)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self.shared_strings[int(raw_value)]
        if cell_type == "n":
            return _normalize_number(raw_value)
        if cell_type == "b":
            return "FALSE" if raw_value == "0" else "TRUE"
        return _unescape(raw_value)


def _parse_column_index(letters: str) -> int:
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    if not 0 < col_no <= _MAX_COLUMNS:
        raise ValueError(f"there is no column {letters!r}")
    return col_no - 1


def _normalize_number(raw_value: str) -> str:
    """Whole numbers as plain digits, so that a tax ID stored as 1.2345678901E+10 keeps its eleven."""
    try:
        number = Decimal(raw_value)
    except ArithmeticError:
        return raw_value
    if (
        number.is_finite()
        and number.adjusted() <= _MAX_EXPONENT
        and number == number.to_integral_value()
    ):
        return str(int(number))
    return raw_value


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
