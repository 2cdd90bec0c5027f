"""Visible text of HTML pages, laid out as a reader sees it.

The tree is built with the end tags that HTML lets authors leave out, and
every element is laid out when it closes, from the layouts of its children:
blocks on lines of their own, paragraphs and the like with a blank line
around, list items with their marks, table cells in aligned columns.
Elements that browsers don't show, or that are hidden by attribute or inline
style, leave nothing.  There is no recursion, so depth is no limit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quote opens a value only after an equals sign; elsewhere it is a character like others.
_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?+)*+)>|[!?/][^<>]*+>?)""", re.DOTALL)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
_STYLE = re.compile(r"""\sstyle\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist audio video canvas".split())
#: Blocks with a blank line around them, and other blocks.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol menu dl table pre xmp blockquote figure fieldset hr".split())
PLAIN = frozenset("""html body div section article aside header footer nav main address form li dt dd tr thead tbody tfoot
                     caption figcaption details summary legend center textarea option""".split())
CELLS = frozenset(("td", "th"))
BLOCKS = SPACED | PLAIN
#: Elements that pass their rows on to the table around them.
TABLE_PARTS = frozenset("table thead tbody tfoot tr".split())
#: What a start tag closes, and the elements that it doesn't reach beyond.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
CLOSES |= {"tbody": CLOSES["thead"], "tfoot": CLOSES["thead"]}
#: Columns are padded up to this width; longer cells stand out of them.
WIDEST_COLUMN = 40
#: Spaces between columns, and the spans that browsers allow at most.
GAP, WIDEST_SPAN, LONGEST_SPAN = 2, 1000, 65534


class _Cell(NamedTuple):
    """A table cell: its lines, is there a spaced block among them?, and how many columns and rows it covers."""

    lines: list[str]
    spaced: bool
    across: int
    down: int


class _Element:
    """An open element with the layouts of its children: text, blocks of (lines, spaced) and table rows.

    Each row comes with the number of parts before it.
    """

    __slots__ = ("tag", "hidden", "attributes", "parts", "rows", "items")

    def __init__(self, tag: str, hidden: bool, attributes: str = ""):
        self.tag, self.hidden, self.attributes = tag, hidden, attributes
        self.parts: list = []
        self.rows: list[tuple[int, list[_Cell]]] = []
        self.items = self.number("start", 1) - 1 if tag == "ol" else 0

    def number(self, name: str, default: int) -> int:
        """An attribute that holds a whole number."""
        found = re.search(rf"""\s{name}\s*=\s*["']?\s*([+-]?[0-9]{{1,9}})""", self.attributes, re.IGNORECASE) if self.attributes else None
        return int(found[1]) if found else default

    def span(self, name: str, most: int) -> int:
        """How many columns or rows a cell covers."""
        return max(1, min(self.number(name, 1), most))


def _lines(parts: list) -> tuple[list[str], bool]:
    """Lay out text and blocks below each other; is there a spaced block among them?"""
    out: list[str] = []
    text: list[str] = []
    spaced = False
    gap = False

    def flush() -> None:
        nonlocal gap
        found = [s.strip(" ") for s in _SPACE.sub(" ", "".join(text)).split("\v")] if text else []
        text.clear()
        if len(found) > 1 and not found[-1]:
            found.pop()  # a break at the end of a block adds no line
        if any(found):
            if gap and out:
                out.append("")
            out.extend(found)
            gap = False

    for part in parts:
        if isinstance(part, str):
            text.append(part)
            continue
        flush()
        lines, apart = part
        if lines:
            if out and (gap or apart):
                out.append("")
            out.extend(lines)
            gap, spaced = apart, spaced or apart
    flush()
    return out, spaced


def _table(rows: list[list[_Cell]]) -> list[str]:
    """Cells side by side in columns, those of several lines line by line.

    A cell that covers several columns or rows keeps the others out of them.
    A table with paragraphs, lists or tables in its cells arranges the page and is
    laid out as blocks.
    """
    if any(cell.spaced for row in rows for cell in row):
        return [line for row in rows for cell in row for line in cell.lines]
    taken: dict[int, int] = {}  # rows for which a cell from above still covers a column
    placed: list[list[tuple[int, list[str]]]] = []
    widths: dict[int, int] = {}
    for row in rows:
        column, here, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell in row:
            while taken.get(column):
                column += 1
            here.append((column, cell.lines))
            if cell.across == 1:
                widths[column] = max(widths.get(column, 0), min(WIDEST_COLUMN, max(map(len, cell.lines), default=0)))
            if cell.down > 1:
                below |= dict.fromkeys(range(column, column + cell.across), cell.down - 1)
            column += cell.across
        placed.append(here)
        taken = below
    begins, at = {}, 0
    for column in range(max((c for row in placed for c, _ in row), default=-1) + 1):
        begins[column] = at
        at += widths[column] + GAP if column in widths else 0
    out = []
    for row in placed:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            line = ""
            for column, lines in row:
                if i < len(lines) and lines[i]:
                    line = (line + " " * GAP if line else line).ljust(begins[column]) + lines[i]
            out.append(line)
    return out


def _with_rows(element: _Element) -> list:
    """The parts of an element that is no table, with its rows laid out where they stand."""
    out, at = [], 0
    for place, rows in groupby(element.rows, key=lambda x: x[0]):
        out += [*element.parts[at:place], (_table([row for _, row in rows]), False)]
        at = place
    return out + element.parts[at:]


def _in_table(above: list[_Element]) -> bool:
    """Is a table nearer than a cell or caption?"""
    return next((e.tag == "table" for e in reversed(above) if e.tag in CELLS or e.tag in ("table", "caption")), False)


def _close(element: _Element, above: list[_Element]) -> None:
    """Lay out an element and hand the result to its parent, the last of the elements *above* it."""
    tag, parent = element.tag, above[-1]
    if element.hidden:
        return
    if element.rows and (tag in CELLS or tag in BLOCKS - TABLE_PARTS):
        if tag not in CELLS and tag != "caption" and _in_table(above):
            parent.rows += [(len(parent.parts), row) for _, row in element.rows]
        else:
            element.parts = _with_rows(element)
    if tag in ("pre", "xmp", "textarea"):
        flat = "".join(p if isinstance(p, str) else "\n".join(["", *p[0], ""]) for p in element.parts)
        parent.parts.append(([s.rstrip() for s in flat.replace("\v", "\n").strip("\n").split("\n")] if flat.strip() else [], True))
    elif tag in CELLS:
        cell = _Cell(*_lines(element.parts), element.span("colspan", WIDEST_SPAN), element.span("rowspan", LONGEST_SPAN))
        parent.rows.append((len(parent.parts), [cell]))
    elif tag == "tr":
        row = [cell for _, cells in element.rows for cell in cells]
        rest = _lines(element.parts)
        parent.rows += [(len(parent.parts), row)] if row else []
        if rest[0]:
            parent.parts.append(rest)
    elif tag in ("thead", "tbody", "tfoot"):
        parent.rows += [(len(parent.parts) + place, row) for place, row in element.rows]
        parent.parts += element.parts
    elif tag == "table":
        before = _lines(element.parts)[0]
        parent.parts.append((before + _table([row for _, row in element.rows]), True))
    elif tag == "li":
        parent.items = element.number("value", parent.items + 1)
        mark = f"{parent.items}. " if parent.tag == "ol" else "- "
        lines, _ = _lines(element.parts)
        parent.parts.append(([(mark if i == 0 else " " * len(mark)) + s if s else s for i, s in enumerate(lines)], False))
    elif tag in BLOCKS:
        lines, spaced = _lines(element.parts)
        parent.parts.append((lines, spaced or tag in SPACED))
    else:
        parent.rows += [(len(parent.parts) + place, row) for place, row in element.rows]
        parent.parts += element.parts


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in UNSEEN:
        return True
    if not attributes.strip():
        return False
    style = _STYLE.search(attributes)
    bare = re.sub(r"""=\s*(?:"[^"]*"|'[^']*')""", "=", attributes)
    return bool(_HIDDEN_ATTRIBUTE.search(bare) or style and _HIDING.search(style[1]))


def visible_text(html: str | None) -> str:
    """The text that a reader sees; empty for NULL, for empty pages and for pages that show nothing."""
    if not html:
        return ""
    root = _Element("", False)
    stack, opened = [root], Counter()

    def close_top() -> None:
        element = stack.pop()
        opened[element.tag] -= 1
        _close(element, stack)

    def close(tags: set[str], barrier: set[str]) -> None:
        """Close the nearest open element of *tags*, with all inside it, unless an element of *barrier* is nearer."""
        if any(opened[t] > 0 for t in tags):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in tags:
                    while len(stack) > i:
                        close_top()
                    return
                if stack[i].tag in barrier:
                    return

    at = 0
    while at < len(html):
        found = _TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not stack[-1].hidden:
            stack[-1].parts.append(unescape(text).replace("\v", " "))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            close({tag}, {"table"} if tag != "table" else set())
            continue
        if tag in BLOCKS:
            close({"p"}, {"table", "td", "th", "button"})
        if tag in CLOSES:
            close(*CLOSES[tag])
        if tag in VOID:
            if tag == "br" and not stack[-1].hidden:
                stack[-1].parts.append("\v")  # a line break within text
            elif tag == "hr":
                stack[-1].parts.append(([], True))
            continue
        stack.append(_Element(tag, stack[-1].hidden or _is_hidden(tag, found[3]), found[3]))
        opened[tag] += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}[^>]*>?", re.IGNORECASE).search(html, at)
            if not stack[-1].hidden:
                stack[-1].parts.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
            close_top()
    while len(stack) > 1:
        close_top()
    return "\n".join(_lines(_with_rows(root))[0]).strip("\n")


def page_text(html: Column | str) -> Column:
    """Column expression: the visible text of each page."""
    @F.pandas_udf("string")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([visible_text(h) for h in batch], dtype=object)

    return render(html)
