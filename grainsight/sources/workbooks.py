"""Parse ``.xlsx`` workbooks, for which Spark has no built-in reader.

Executors parse the workbooks in parallel across files and extract only the stored cell values. All
downstream processing uses the resulting rows of cells.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

from grainsight.runtime import portable, repartition_small_input

_SCHEMA = "path string, sheet string, row_idx int, cells array<string>, error string"
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000

# Worksheet size limits of the XLSX format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_ESCAPED_CHARACTERS = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    RuntimeError,
    ValueError,
)


def parse_workbooks(
    workbooks: DataFrame, sheets: Collection[str] | None = None
) -> DataFrame:
    """Parse a DataFrame of ``path`` and ``content`` into sheet rows, optionally only for the given ``sheets``.

    Each sheet yields rows from its first row to its last non-empty one, and each row holds cells from column A
    to its last non-empty cell. An unreadable workbook yields a single row with only ``path`` and ``error`` set.
    """
    sheet_names = None if sheets is None else frozenset(sheets)

    @portable
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows += _try_parse_workbook(path.as_py(), content.as_py(), sheet_names)
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)
                    rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), _ARROW_SCHEMA)

    return repartition_small_input(workbooks.select("path", "content")).mapInArrow(
        parse_batches, _SCHEMA
    )


def get_parsed_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from the output of :func:`parse_workbooks`."""
    return parsed_df.filter("error IS NULL").drop("error")


def get_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``error`` of each failure in the output of :func:`parse_workbooks`."""
    return parsed_df.filter("error IS NOT NULL").select("path", "error")


def _try_parse_workbook(
    path: str, content: bytes | None, sheet_names: frozenset[str] | None
) -> list[tuple]:
    if content is None:
        return [(path, None, None, None, "no content")]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (path, *row, None) for row in _iter_workbook_rows(archive, sheet_names)
            ]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        return [(path, None, None, None, f"{type(error).__name__}: {error}")]


def _iter_workbook_rows(
    archive: zipfile.ZipFile, sheet_names: frozenset[str] | None
) -> Iterator[tuple]:
    sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )
    sheets = [
        sheet
        for sheet in sheets
        if sheet_names is None or sheet.attrib["name"] in sheet_names
    ]
    if not sheets:
        return
    part_paths, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        part_path = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        part_paths[relationship.attrib["Id"]] = part_path
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item) for item in _iter_elements(archive, part_path, "si")
            ]
    for sheet in sheets:
        (relationship_id,) = (
            value for key, value in sheet.items() if key.endswith("}id")
        )
        cells_by_row = dict(
            _iter_non_empty_rows(
                _iter_elements(archive, part_paths[relationship_id], "row"),
                shared_strings,
            )
        )
        for row_idx in range(max(cells_by_row, default=-1) + 1):
            yield sheet.attrib["name"], row_idx, cells_by_row.get(row_idx, [])


def _iter_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[Element]:
    """Stream the elements with the given tag from an XML part, without loading the whole part into memory."""
    suffix = "}" + tag
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_non_empty_rows(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        values, column_no = {}, 0
        for cell in row:
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if value := _read_cell_value(cell, shared_strings):
                values[column_no] = value
        if values:
            if not (0 < row_no <= _MAX_ROWS and max(values) <= _MAX_COLUMNS):
                raise ValueError(f"row {row_no} has a cell outside the sheet")
            yield row_no - 1, [
                values.get(number) for number in range(1, max(values) + 1)
            ]


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)]
                if cell.get("t") == "s"
                else _unescape(child.text)
            )
    return None


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, ignoring phonetic runs."""
    return _unescape(
        "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    )


def _unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        return bytes.fromhex(match[0].replace("_x", "").replace("_", "")).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decode, text) if "_x" in text else text
