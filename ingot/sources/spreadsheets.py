"""Read Excel workbooks (.xlsx). Spark has no reader for them, so tasks parse them row by row."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark.sql import DataFrame

from ingot.functions.names import normalize_names
from ingot.operators.expand import flat_map_column
from ingot.sources.contents import select_file_metadata

# IDs of Excel's built-in date and time number formats.
_DATE_FORMATS = {str(format_id) for format_id in (*range(14, 23), *range(45, 48))}
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)
_ROW_SCHEMA = (
    "sheet_no int, sheet string, row_no int, cells map<string,string>, problem string"
)


def sheet_rows(files_df: DataFrame, only: str | int | None = None) -> DataFrame:
    """Return ``sheet_no``, ``sheet``, ``row_no`` and ``cells`` for each non-empty data row.

    A sheet's first non-empty row is its header. ``cells`` maps normalized header names to strings,
    with dates in ISO format. An unreadable file yields one row with the error in ``problem``.
    Set ``only`` to a sheet name or number to parse just that sheet.
    """
    return flat_map_column(
        select_file_metadata(files_df, "file_content"),
        "file_content",
        partial(_read, only),
        _ROW_SCHEMA,
    )


def _read(only: str | int | None, content: bytes) -> list[tuple]:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            return list(_Workbook(archive).rows(only))
    except _CORRUPT_FILE_ERRORS as error:
        return [(None, None, None, None, f"Not a readable workbook: {error}")]


class _Workbook:
    def __init__(self, archive: ZipFile) -> None:
        self._archive = archive
        self._book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        self._strings = [
            _rich_text(item) for item in self._part("sharedStrings.xml", "{*}si")
        ]
        custom_date_formats = {
            entry.get("numFmtId")
            for entry in self._part("styles.xml", "{*}numFmts/{*}numFmt")
            if re.search(
                "(?i)[dyhs]",
                re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", entry.get("formatCode")),
            )
        }
        styles = self._part("styles.xml", "{*}cellXfs/{*}xf")
        date_formats = _DATE_FORMATS | custom_date_formats
        self._date_styles = {
            str(i) for i, s in enumerate(styles) if s.get("numFmtId") in date_formats
        }
        uses_1904_epoch = any(p.get("date1904") in ("1", "true") for p in self._book)
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, only: str | int | None) -> Iterator[tuple]:
        targets = {
            r.get("Id"): r.get("Target")
            for r in self._part("_rels/workbook.xml.rels", "*")
        }
        for sheet_no, sheet in enumerate(self._book.iterfind("{*}sheets/{*}sheet"), 1):
            if only not in (None, sheet_no, sheet.get("name")):
                continue
            (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
            rows = self._filled_rows("xl/" + targets[rel_id].removeprefix("/xl/"))
            _, raw_header = next(rows, (0, {}))
            header = dict(
                zip(raw_header, normalize_names(raw_header.values()), strict=True)
            )
            for row_no, values in rows:
                cells = [(name, values.get(column)) for column, name in header.items()]
                yield sheet_no, sheet.get("name"), row_no, cells, None

    def _filled_rows(self, sheet_path: str) -> Iterator[tuple[int, dict[int, str]]]:
        row_no = 0
        for _, row in ElementTree.iterparse(self._archive.open(sheet_path)):
            if row.tag.endswith("}row"):
                row_no = int(row.get("r", row_no + 1))
                column = 0
                values = {}
                for cell in row.iterfind("{*}c"):
                    column = _column_number(cell.get("r", "")) or column + 1
                    if text := self._text(cell):
                        values[column] = text
                row.clear()
                if values:
                    yield row_no, values

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_rich_text, cell.iterfind("{*}is")))
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "true" if value == "1" else "false"
        if cell_type == "n" and cell.get("s") in self._date_styles:
            timestamp = self._epoch + timedelta(
                milliseconds=int(float(value) * 86_400_000 + 0.5)
            )
            return timestamp.isoformat().removesuffix("T00:00:00")
        return value

    def _part(self, name: str, xpath: str) -> list[ElementTree.Element]:
        if f"xl/{name}" not in self._archive.namelist():
            return []
        return ElementTree.fromstring(self._archive.read(f"xl/{name}")).findall(xpath)


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 28 for ``AB7``."""
    letters = reversed(cell_ref.rstrip("0123456789"))
    return sum((ord(letter) - 64) * 26**i for i, letter in enumerate(letters))
