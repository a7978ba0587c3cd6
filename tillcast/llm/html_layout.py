"""Render an HTML tree as plain text, with line breaks between blocks, indented lists and aligned tables."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

from tillcast.llm.html_tree import CELLS, ROW_GROUPS, Element

_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_LISTS = frozenset("dir menu ol ul".split())
_INDENTED = frozenset("blockquote dd".split())
# <input> types that do not display their value as text.
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_INDENT, _COLUMN_GAP = "  ", 2
# Wider cells overflow their column. Without this limit, one long line would pad every row of the table.
_MAX_COLUMN_WIDTH = 80
_MAX_SPAN = 1000
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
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


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_numeral(number: int, list_type: str) -> str:
    numeral = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif list_type in ("i", "I") and 0 < number < 4000:
        for letters, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += letters * count
    return (numeral.upper() if list_type.isupper() else numeral) or str(number)


class _ListMarkers:
    """Generates the bullet or number for each item in a list."""

    def __init__(self, element: Element):
        self._list = element
        self._step = -1 if "reversed" in element.attributes else 1
        default_start = (
            1 if self._step > 0 else sum(1 for _ in _iter_children(element, {"li"}))
        )
        self._next = _parse_int_attribute(element, "start", default_start)

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        if item.style.get("list-style", self._list.style.get("list-style")) == "none":
            return ""
        return (
            f"{_format_numeral(number, self._list.attributes.get('type', '1'))}. "
            if self._list.tag == "ol"
            else "- "
        )


@dataclass(frozen=True)
class _Context:
    """Rendering state that an element inherits from its ancestors."""

    white_space: str = "normal"
    markers: _ListMarkers | None = None

    def inside(self, element: Element) -> "_Context":
        if element.tag not in _LISTS and "white-space" not in element.style:
            return self
        markers = _ListMarkers(element) if element.tag in _LISTS else self.markers
        return _Context(element.style.get("white-space", self.white_space), markers)


class _LineBuilder:
    """Builds output lines. Spaces and margins are deferred until text follows, so they collapse and never trail."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._owes_space = self._owes_margin = False

    def _write(self, text: str) -> None:
        if self._owes_margin and self._lines and self._lines[-1]:
            self._lines.append("")
        self._line.append(" " + text if self._owes_space and self._line else text)
        self._owes_space = self._owes_margin = False

    def _break_line(self) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip(" \t")
        if line or self._lines:
            self._lines.append(line)
        self._line = []

    def _break_block(self, has_margin: bool) -> None:
        if self._line:
            self._break_line()
        self._owes_margin |= has_margin

    def _add_text(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        for i, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            if i:
                self._break_line()
            collapsed = (
                "" if preserve_spaces else _COLLAPSIBLE_WHITESPACE.sub(" ", line)
            )
            self._owes_space |= collapsed.startswith(" ")
            if content := line if preserve_spaces else collapsed.strip(" "):
                self._write(content)
                self._owes_space = collapsed.endswith(" ")

    def _add_lines(self, lines: list[str], first_prefix: str = "") -> None:
        for i, line in enumerate(lines):
            self._write((" " * len(first_prefix) if i else first_prefix) + line)
            self._break_line()

    def _add_block(self, element: Element, parent_context: _Context) -> None:
        has_margin = "spacing" in element.style and not (
            element.tag in _LISTS and parent_context.markers
        )
        self._break_block(has_margin)
        if element.tag == "table":
            self.add(
                list(_iter_non_cell_content(element)), parent_context.inside(element)
            )
            self._break_block(False)
            self._add_lines(_render_table(element, parent_context.inside(element)))
        elif element.style["display"] == "list-item":
            marker = (
                parent_context.markers.take(element) if parent_context.markers else "- "
            )
            self._add_lines(_render_lines(element, parent_context), marker)
        elif element.tag in _INDENTED:
            self._add_lines(_render_lines(element, parent_context), _INDENT)
        else:
            self.add(element.children, parent_context.inside(element))
        self._break_block(has_margin)

    def add(self, nodes: list[Element | str], context: _Context) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node, context.white_space)
            elif node.tag == "br":
                self._break_line()
            elif node.tag == "input":
                if (
                    node.visible
                    and node.attributes.get("type", "").lower()
                    not in _NON_TEXT_INPUT_TYPES
                ):
                    self._add_text(f" {node.attributes.get('value', '')} ", "normal")
            elif node.style.get("display") in _BLOCK_DISPLAYS:
                self._add_block(node, context)
            else:
                needs_space = (
                    node.tag == "button" or node.style.get("display") == "table-cell"
                )
                self._owes_space |= needs_space
                self.add(node.children, context.inside(node))
                self._owes_space |= needs_space

    def finish(self) -> list[str]:
        self._break_block(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def _render_lines(element: Element, parent_context: _Context) -> list[str]:
    builder = _LineBuilder()
    builder.add(element.children, parent_context.inside(element))
    return builder.finish()


def _iter_children(
    element: Element, tags: frozenset[str] | set[str]
) -> Iterator[Element]:
    return (
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in tags
    )


def _iter_non_cell_content(element: Element) -> Iterator[Element | str]:
    """Yield captions and other table content outside any cell. Browsers render both above the table."""
    for child in element.children:
        tag = None if isinstance(child, str) else child.tag
        if tag == "tr" or tag in ROW_GROUPS:
            yield from _iter_non_cell_content(child)
        elif tag not in CELLS:
            yield child


@dataclass(frozen=True)
class _Cell:
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str | None


def _layout_cells(table: Element, context: _Context) -> Iterator[list[_Cell]]:
    """Yield each row's cells, header first and footer last, skipping columns occupied by an earlier rowspan."""
    for group in sorted(
        _iter_children(table, ROW_GROUPS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
    ):
        # Maps start column to (end column, end row), to track cells that span into later rows.
        spans: dict[int, tuple[int, int]] = {}
        for row_index, row in enumerate(_iter_children(group, {"tr"})):
            cells, column = [], 0
            for cell in _iter_children(row, CELLS):
                while column in spans and spans[column][1] > row_index:
                    column = spans[column][0]
                end = column + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN
                )
                spans[column] = (
                    end,
                    row_index
                    + (_parse_int_attribute(cell, "rowspan", 1) or len(group.children)),
                )
                alignment = cell.style.get("text-align", row.style.get("text-align"))
                cells.append(
                    _Cell(column, end, _render_lines(cell, context), alignment)
                )
                column = end
            yield [cell for cell in cells if cell.lines]


def _compute_column_offsets(rows: list[list[_Cell]]) -> dict[int, int]:
    """Return the smallest start offset for each column that leaves room for all cells ending before it."""
    cells_by_end_column: dict[int, list[_Cell]] = {}
    for cell in (cell for row in rows for cell in row):
        cells_by_end_column.setdefault(cell.first_column, [])
        cells_by_end_column.setdefault(cell.end_column, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.first_column] + width + _COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _render_table(table: Element, context: _Context) -> list[str]:
    rows = list(_layout_cells(table, _Context(context.white_space)))
    offsets, lines = _compute_column_offsets(rows), []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            left = offsets[cell.first_column]
            for i, line in enumerate(cell.lines):
                free_width = max(
                    offsets[cell.end_column]
                    - _COLUMN_GAP
                    - left
                    - _display_width(line),
                    0,
                )
                start = left + {"right": free_width, "center": free_width // 2}.get(
                    cell.alignment, 0
                )
                padding = max(start - line_widths[i], _COLUMN_GAP if parts[i] else 0)
                parts[i].append(" " * padding + line)
                line_widths[i] += padding + _display_width(line)
        lines += map("".join, parts)
    return lines


def render(body: Element) -> str:
    """Render an element tree as text, without leading or trailing blank lines."""
    return "\n".join(_render_lines(body, _Context()))
