"""Render an element tree as plain text: lines, paragraph spacing, list markers and table columns."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

from tillwise.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
)

# Blocks that browsers render with a margin; they get a blank line before and after.
_SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTED_TAGS = {"blockquote", "dd"}
_INDENT = "  "
_COLUMN_GAP = 2

# Cap padding at these widths so that one huge cell cannot bloat every row. Text is never truncated.
_MAX_CELL_WIDTH = 80
_MAX_TABLE_WIDTH = 400

# Roman numerals in descending order of value, including subtractive pairs.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_PRESERVE_SPACE_MODES = {"break-spaces", "pre", "pre-wrap"}
_PRESERVE_NEWLINE_MODES = _PRESERVE_SPACE_MODES | {"pre-line"}
_WHITESPACE_RE = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")


def render(root: Element) -> str:
    """Render all visible text in the tree."""
    return "\n".join(_render_lines(root)).replace("\xa0", " ").strip("\n")


@dataclass
class _Cell:
    first_column: int
    end_column: int
    lines: list[str]


class _LineBuffer:
    """Accumulates rendered lines from top to bottom."""

    def __init__(self, in_list: bool) -> None:
        self.lines: list[str] = []
        self._line: list[str] = []
        self._in_list, self._wants_gap = in_list, False
        self._item_number, self._item_step = 1, 1

    def add_children(self, element: Element) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in _child_elements(element) if child.tag == "summary"
            ][:1]
        for child in children:
            self._add(child, element)

    def end_line(self, even_if_empty: bool = False) -> None:
        line, self._line = "".join(self._line).rstrip(" \xa0"), []
        if line or even_if_empty:
            self._add_lines([line])

    def _add(self, node: Element | str, parent: Element) -> None:
        if isinstance(node, str):
            self._add_text(node, parent.white_space)
        elif node.display == "none":
            return
        elif node.tag == "br":
            self.end_line(even_if_empty=True)
        elif node.display == "inline" and node.tag != "table":
            self.add_children(node)
        else:
            self._add_block(node)

    def _add_text(self, text: str, white_space: str) -> None:
        if white_space in _PRESERVE_NEWLINE_MODES:
            *full_lines, text = text.split("\n")
            for line in full_lines:
                self._write(line, white_space)
                self.end_line(even_if_empty=True)
        self._write(text, white_space)

    def _write(self, text: str, white_space: str) -> None:
        if white_space not in _PRESERVE_SPACE_MODES:
            text = _WHITESPACE_RE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append completed lines, prefixing the first with the marker and indenting the rest to match."""
        if lines:
            if self._wants_gap and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self._wants_gap = False
            self.lines.append((marker + lines[0]).rstrip(" "))
            self.lines += [line and " " * len(marker) + line for line in lines[1:]]

    def _add_block(self, block: Element) -> None:
        has_margin = block.tag in _SPACED_TAGS and not (
            block.tag in LIST_TAGS and self._in_list
        )
        self.end_line()
        self._wants_gap |= has_margin
        if block.tag == "table":
            self._add_table(block)
        elif block.tag == "li":
            self._add_lines(_render_lines(block, in_list=True), self._marker(block))
        elif block.tag in _INDENTED_TAGS:
            self._add_lines(_render_lines(block), _INDENT)
        elif block.tag in LIST_TAGS:
            self._add_list(block)
        else:
            self.add_children(block)
        self.end_line()
        self._wants_gap |= has_margin

    def _add_list(self, element: Element) -> None:
        outer_counter = self._item_number, self._item_step
        start, self._item_step = 1, 1
        if "reversed" in element.attributes:
            start = sum(
                item.tag == "li" and item.display != "none"
                for item in _child_elements(element)
            )
            self._item_step = -1
        self._item_number = _get_int_attribute(element, "start", start)
        self.add_children(element)
        self._item_number, self._item_step = outer_counter

    def _marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._item_number)
        self._item_number = number + self._item_step
        if item.list_style.startswith(("decimal", "lower", "upper")):
            return f"{_format_list_number(number, item.list_style)}. "
        return "" if item.list_style == "none" else "* "

    def _add_table(self, table: Element) -> None:
        rows = _place_cells(list(self._rows(table)))
        self.end_line()
        offsets = _compute_column_offsets([cell for row in rows for cell in row])
        for row in rows:
            self._add_lines(_render_row(row, offsets))

    def _rows(self, element: Element) -> Iterator[list[Element]]:
        """Yield each row's cells. Captions and non-cell content render before the table, as in browsers."""
        cells = []
        for child in element.children:
            tag = (
                None if isinstance(child, str) or child.display == "none" else child.tag
            )
            if tag in CELL_TAGS:
                cells.append(child)
            elif tag == "tr" or tag in ROW_GROUP_TAGS:
                yield from self._rows(child)
            else:
                self._add(child, element)
        if cells or element.tag == "tr":
            yield cells


def _render_lines(element: Element, in_list: bool = False) -> list[str]:
    buffer = _LineBuffer(in_list)
    buffer.add_children(element)
    buffer.end_line()
    return buffer.lines


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if isinstance(child, Element)]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_style: str) -> str:
    """Format the number as letters or Roman numerals per ``list_style``, falling back to digits."""
    numeral = ""
    if list_style.endswith(("alpha", "latin")):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif list_style.endswith("roman") and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.upper() if list_style.startswith("upper") else numeral) or str(
        number
    )


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell its column range, skipping columns occupied by an earlier row's rowspan."""
    grid: list[list[_Cell]] = []
    spans: dict[int, tuple[int, int]] = {}
    for row, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell in cells:
            while column in spans and row < spans[column][1]:
                column = spans[column][0]
            end = column + max(1, _get_int_attribute(cell, "colspan", 1))
            spans[column] = end, row + (
                _get_int_attribute(cell, "rowspan", 1) or len(rows)
            )
            grid[-1].append(_Cell(column, end, _render_lines(cell)))
            column = end
    return grid


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's smallest offset that does not overlap the cells ending before it."""
    offsets, offset = {0: 0}, 0
    for cell in sorted(cells, key=lambda cell: cell.end_column):
        if cell.lines:
            width = min(max(map(_display_width, cell.lines)), _MAX_CELL_WIDTH)
            offset = max(offset, offsets[cell.first_column] + width + _COLUMN_GAP)
        offsets[cell.end_column] = min(offset, _MAX_TABLE_WIDTH)
    return offsets


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        for i, text in enumerate(cell.lines):
            padding = max(
                offsets[cell.first_column] - widths[i], _COLUMN_GAP if widths[i] else 0
            )
            lines[i] += [" " * padding, text]
            widths[i] += padding + _display_width(text)
    return ["".join(parts).rstrip(" ") for parts in lines]


def _display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining characters as 0."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
