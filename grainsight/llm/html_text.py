"""Extract visible text from HTML pages, formatted as a text-mode browser would render it."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from grainsight.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_visible,
)
from grainsight.llm.text import text_or_empty
from grainsight.llm.word_hashes import split_batches

_COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "tr"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = "  "
# Wider cells are not truncated, but they don't increase the column width for other rows.
_MAX_COLUMN_WIDTH = 80
# Rows with more columns wrap to the next line.
_MAX_COLUMNS = 64


def extract_text(
    pages: DataFrame, *, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """Return the id and visible ``text`` of each page, including navigation text.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks by a line break. List
    items are bulleted or numbered and indented by depth, table cells are aligned in columns, and preformatted
    text keeps its whitespace. Scripts, styles, comments, templates, fallback content, closed dialogs and details,
    and content hidden by ``hidden`` or an inline style are excluded. Style sheets are not applied.

    Null and empty pages produce an empty string. Malformed markup and invalid UTF-8 are tolerated, and pages are
    never truncated by length or depth. Duplicate rows and null ids are processed normally, other columns are
    ignored, and empty input produces empty output. No shuffle is required.
    """
    html_df = pages.select(
        col(id_column).alias("id"),
        make_valid_utf8(text_or_empty(html_column)).alias("text"),
    )
    return html_df.mapInArrow(_render_pages, html_df.schema).toDF(id_column, "text")


def render(html: str) -> str:
    """Render a single page as plain text. See :func:`extract_text` for the formatting rules."""
    return "\n".join(_render_element_lines(parse_visible(html)))


def _render_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = [render(html) for html in batch["text"].to_pylist()]
        yield pa.record_batch(
            [batch["id"], pa.array(texts, batch["text"].type)], batch.schema
        )


def _render_element_lines(element: Element) -> list[str]:
    builder = _TextBuilder()
    builder.add_children(element, preformatted=False)
    return builder.finish()


class _TextBuilder:
    """Accumulate output lines. Breaks and spaces are deferred until the next text, so adjacent ones collapse."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self.margins: list[str] = []
        self.breaks = 0
        self.space = False
        self.numbers: list[int | None] = []

    def finish(self) -> list[str]:
        return [
            "".join(fragments).rstrip(" ").replace("\xa0", " ")
            for fragments in self.lines
        ]

    def add_children(self, element: Element, preformatted: bool) -> None:
        for child in element.children:
            if not isinstance(child, str):
                self._add_element(child, preformatted or child.tag in PREFORMATTED_TAGS)
            elif preformatted:
                is_block_start = (
                    child is element.children[0] and element.tag in PREFORMATTED_TAGS
                )
                self._add_lines(
                    (child.removeprefix("\n") if is_block_start else child).split("\n")
                )
            else:
                text = _COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", child)
                self.space |= text.startswith(" ")
                self._write(text.strip(" "))
                self.space |= text.endswith(" ")

    def _add_element(self, element: Element, preformatted: bool) -> None:
        tag = element.tag
        is_sublist = tag in LIST_TAGS and self.numbers
        min_breaks = (
            2
            if tag in PARAGRAPH_TAGS and not is_sublist
            else int(tag in _LINE_BREAK_TAGS)
        )
        self.breaks = max(self.breaks, min_breaks) + (tag == "br")
        self.space |= tag in CELL_TAGS
        margin = self._marker(element) if tag == "li" else _INDENTS.get(tag)
        if margin:
            self.margins.append(margin)
        if tag in LIST_TAGS:
            self.numbers.append(
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.add_children(element, preformatted)
            self.numbers.pop()
        elif tag == "table":
            self._add_table(element)
        else:
            self.add_children(element, preformatted)
        if margin:
            self.margins.pop()
        self.breaks = max(self.breaks, min_breaks)

    def _marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "- "
        number = _parse_int_attribute(item, "value", self.numbers[-1])
        self.numbers[-1] = number + 1
        return f"{number}. "

    def _add_table(self, table: Element) -> None:
        """Render the caption and any other content outside the cells, followed by the rows."""
        non_cell_content = Element("div", {}, [])
        rows = []
        _collect_table_content(table, non_cell_content.children, rows)
        self._add_element(non_cell_content, preformatted=False)
        self._add_lines(_align_columns(_build_cell_grid(rows)))

    def _add_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            self.breaks += index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self.breaks or not self.lines:
            self.lines += [[]] * (self.breaks - 1 if self.lines else 0) + [
                list(self.margins)
            ]
            # Show list markers on the first line only; indent continuation lines by the same width.
            self.margins = [" " * len(margin) for margin in self.margins]
        elif self.space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self.breaks, self.space = 0, False


def _collect_table_content(
    element: Element, non_cell_nodes: list, rows: list[list[Element]]
) -> None:
    for child in element.children:
        tag = None if isinstance(child, str) else child.tag
        if tag == "tr":
            rows.append([])
        if tag == "tr" or tag in ROW_GROUP_TAGS:
            _collect_table_content(child, non_cell_nodes, rows)
        else:
            (rows[-1] if tag in CELL_TAGS and rows else non_cell_nodes).append(child)


def _build_cell_grid(rows: list[list[Element]]) -> list[list[list[str]]]:
    """Return each cell's lines, indexed by row and column. Extra slots covered by a colspan or rowspan are empty."""
    grid, rowspan_ends = [], {}
    for cells in rows:
        grid.append(row := [])
        for cell in cells:
            if len(row) >= _MAX_COLUMNS:
                grid.append(row := [])
            while len(row) < _MAX_COLUMNS and rowspan_ends.get(len(row), 0) > len(grid):
                row.append([])
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMNS
            )
            rowspan_ends |= dict.fromkeys(
                range(len(row), len(row) + colspan),
                len(grid) + _parse_int_attribute(cell, "rowspan", 1),
            )
            row += [_render_element_lines(cell)] + [[]] * (colspan - 1)
    return grid


def _align_columns(grid: list[list[list[str]]]) -> list[str]:
    lines = [
        [(text, _display_width(text)) for text in line]
        for row in grid
        for line in zip_longest(*row, fillvalue="")
    ]
    widths: dict[int, int] = {}
    for line in lines:
        for column, (_, width) in enumerate(line):
            widths[column] = max(
                widths.get(column, 0), width if width <= _MAX_COLUMN_WIDTH else 1
            )
    return [
        _COLUMN_GAP.join(
            text + " " * (widths[column] - width)
            for column, (text, width) in enumerate(line)
            if widths[column]
        ).rstrip(" ")
        for line in lines
    ]


def _display_width(text: str) -> int:
    """Return the width in terminal columns. East Asian wide characters count as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    width = sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
    return max(width, 1)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
